"""Collect, score, publish and report on social posts. Each command runs one job."""

import argparse
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from postlens import classifiers, schema
from postlens.operators import audits
from postlens.operators.collection import BLOCKED_LANGUAGES, CollectionRules
from postlens.operators.companies import list_companies
from postlens.plans import (
    audience,
    collect,
    end_to_end,
    publish,
    repair,
    score,
    train,
    upsert,
)
from postlens.queries import available_queries
from postlens.queries.inputs import Inputs
from postlens.session import build_session
from postlens.sources.jdbc import JdbcStore
from postlens.sources.keyed import KeyedTable
from postlens.sources.layout import StorageLayout
from postlens.sources.pages import read_search_pages
from postlens.sources.raw_csv import split_records
from postlens.sources.records import read_records
from postlens.sources.serving import CatalogStore, ServingStore
from postlens.streaming import bursts, pages, posts, runtime, serving

# Read credentials from environment variables to keep the password out of process listings.
_JDBC_CREDENTIALS = {"user": "POSTLENS_JDBC_USER", "password": "POSTLENS_JDBC_PASSWORD"}


@dataclass(frozen=True)
class RunContext:
    """Builds job dependencies from the parsed options of one CLI invocation."""

    spark: SparkSession
    options: argparse.Namespace

    @property
    def layout(self) -> StorageLayout:
        """The storage layout under ``--root``."""
        return StorageLayout(self.options.root)

    @property
    def inputs(self) -> Inputs:
        """The input tables under ``--data``."""
        if not self.options.data:
            raise SystemExit(f"{self.options.command} needs --data with these options")
        return Inputs(self.spark, self.options.data)

    @property
    def datasets(self) -> list[str]:
        """The selected companies, defaulting to all those in the ``companies`` table."""
        return self.options.companies or list_companies(self.inputs["companies"])

    @property
    def rules(self) -> CollectionRules:
        """The rules for filtering search results."""
        blocked_languages = self.options.blocked_languages
        allowed_handles = self.options.allowed_handles
        return CollectionRules(
            tuple(blocked_languages), self.options.namesake_term, tuple(allowed_handles)
        )

    @property
    def classifier(self) -> classifiers.Classifier:
        """The selected pretrained classifier, defaulting to the term weights under ``--data``."""
        if self.options.onnx:
            return classifiers.onnx_classifier(self.spark, self.options.onnx)
        if self.options.transformers:
            return classifiers.transformers_classifier(self.options.transformers)
        return self.inputs.classifier()

    @property
    def store(self) -> ServingStore:
        """The JDBC store if ``--jdbc-url`` is set, otherwise the Spark catalog."""
        if not self.options.jdbc_url:
            return CatalogStore(self.spark, self.layout.serving, self.options.database)
        credentials = {
            key: os.environ[env_var]
            for key, env_var in _JDBC_CREDENTIALS.items()
            if env_var in os.environ
        }
        return JdbcStore(self.spark, self.options.jdbc_url, credentials)

    def raw_fields(self) -> DataFrame:
        """Read the raw records at ``path``, split into fields and numbered within each file."""
        return split_records(read_records(self.spark, self.options.path))

    def page_stream(self) -> DataFrame:
        """Read the pages in the landing zone as a stream."""
        return runtime.stream_pages(self.spark, self.layout.landing)

    def row_stream(
        self, name: str = "posts", row_schema: str = schema.STORED_POSTS_SCHEMA
    ) -> DataFrame:
        """Read the rows under ``arrivals/<name>`` as a stream."""
        return runtime.stream_rows(self.spark, self.layout.arrivals(name), row_schema)


STREAM_JOBS: dict[str, Callable[[RunContext], runtime.StreamJob]] = {
    "collect": lambda run: pages.collect_posts(
        run.page_stream(), run.layout, run.rules
    ),
    "serve": lambda run: serving.serve_posts(
        run.page_stream(),
        run.inputs.assignments(),
        run.layout,
        run.store,
        run.rules,
        run.classifier,
    ),
    "unique": lambda run: pages.append_unique_posts(
        run.page_stream(), run.layout, run.rules
    ),
    "stalls": lambda run: pages.stall_alerts(run.page_stream(), run.layout, run.rules),
    "cursors": lambda run: pages.track_backfill_cursors(
        run.page_stream(), run.inputs["companies"], run.layout, run.rules
    ),
    "sentiment": lambda run: posts.daily_sentiment(
        run.row_stream(), run.layout, run.classifier
    ),
    "bursts": lambda run: bursts.track_author_bursts(run.row_stream(), run.layout),
    "upsert": lambda run: posts.upsert_posts(
        run.row_stream(),
        run.inputs["post_locations"],
        run.inputs["post_topics"],
        run.layout,
    ),
    "match": lambda run: posts.match_scores(
        run.row_stream(),
        run.row_stream("model_outputs", schema.MODEL_OUTPUTS_SCHEMA),
        run.layout,
    ),
}

# Each option group maps flags to keyword arguments for ``add_argument``.
Options = dict[str, dict]

ROOT_OPTIONS: Options = {
    "--root": {"required": True, "help": "storage root that the job works in"}
}
DATA_OPTIONS: Options = {
    "--data": {"help": "archive: a folder of input tables named <table>.parquet"}
}
COMPANY_OPTIONS: Options = {"--companies": {"nargs": "+", "help": "default: all"}}
TABLE: Options = {
    "--table": {"default": publish.SERVING_TABLE, "help": "default: %(default)s"}
}
PAGE_OPTIONS: Options = {
    "--pages": {"required": True, "help": "folder of newly landed JSON pages"}
}
MODE_OPTIONS: Options = {
    "--mode": {"choices": publish.WRITE_MODES, "default": "overwrite"}
}
EXPORT_OPTIONS: Options = {
    "--export": {
        "choices": score.EXPORT_MODES,
        "default": "file",
        "help": "default: %(default)s",
    }
}
COMPACTION_OPTIONS: Options = {
    "path": {"help": "folder of a table that is merged into"},
    "--keep-snapshots": {"type": int, "default": 2, "help": "default: %(default)s"},
}
ROWS: Options = {"--rows": {"type": int, "default": score.TRIAL_ROWS}}
IMPORTED_OPTIONS: Options = {
    "--imported": {"action": "store_true", "help": "report from a stored copy"}
}
STREAM_OPTIONS: Options = {
    "name": {"choices": STREAM_JOBS},
    "--interval": {
        "help": "keep running, with this time between batches, such as '1 minute'"
    },
}
RAW_FILE_OPTIONS: Options = {"path": {"help": "raw CSV file, or folder of such files"}}
RULE_OPTIONS: Options = {
    "--blocked-languages": {
        "nargs": "*",
        "default": BLOCKED_LANGUAGES,
        "help": "codes to drop",
    },
    "--namesake-term": {"help": "drop authors whose handle contains this"},
    "--allowed-handles": {
        "nargs": "*",
        "default": (),
        "help": "handles that are no namesakes",
    },
}
CLASSIFIER_OPTIONS: Options = {
    **DATA_OPTIONS,
    "--onnx": {
        "metavar": "FOLDER",
        "help": "score with this network, not the archive's weights",
    },
    "--transformers": {
        "nargs": "?",
        "const": classifiers.pretrained.DEFAULT_CHECKPOINT,
        "metavar": "CHECKPOINT",
        "help": "likewise; default checkpoint: %(const)s",
    },
}
STORE_OPTIONS: Options = {
    "--jdbc-url": {
        "help": f"external database; login: {', '.join(_JDBC_CREDENTIALS.values())}"
    },
    "--database": {"help": "name in Spark's catalog, which is used without --jdbc-url"},
}
RESULT_OPTIONS: Options = {
    "--show": {
        "type": int,
        "default": 20,
        "metavar": "ROWS",
        "help": "default: %(default)s",
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
}

Command = Callable[[RunContext], DataFrame]
COMMANDS: dict[str, tuple[Command, Options]] = {}


def command(name: str, options: Options) -> Callable[[Command], Command]:
    """Register the decorated function as a CLI command, using its docstring as the help text."""

    def register(handler: Command) -> Command:
        COMMANDS[name] = handler, options | RESULT_OPTIONS
        return handler

    return register


@command("run", ROOT_OPTIONS | RULE_OPTIONS | CLASSIFIER_OPTIONS | STORE_OPTIONS)
def _run(run: RunContext) -> DataFrame:
    """Collect, score, publish and report on all landed pages."""
    return end_to_end.run_brand_sentiment_pipeline(
        run.spark, run.layout, run.store, run.rules, run.classifier
    )


@command(
    "flow",
    ROOT_OPTIONS | COMPANY_OPTIONS | RULE_OPTIONS | CLASSIFIER_OPTIONS | STORE_OPTIONS,
)
def _flow(run: RunContext) -> DataFrame:
    """Run collect, score, enrich, publish and dashboard, one after another."""
    pipeline_args = run.layout, run.store, run.rules, run.classifier
    return end_to_end.run_dashboard_pipeline(
        run.inputs.assignments(), *pipeline_args, run.options.companies
    )


@command("collect", ROOT_OPTIONS | COMPANY_OPTIONS | RULE_OPTIONS)
def _collect(run: RunContext) -> DataFrame:
    """Overwrite the raw datasets with the posts from the landed pages."""
    return collect.collect_posts(
        run.spark, run.layout, run.rules, run.options.companies
    ).posts


@command("resume", ROOT_OPTIONS | DATA_OPTIONS | PAGE_OPTIONS | RULE_OPTIONS)
def _resume(run: RunContext) -> DataFrame:
    """Add new pages to the raw datasets and derive each company's next search."""
    pages_df = read_search_pages(run.spark, run.options.pages)
    return collect.resume_collection(
        pages_df, run.inputs["companies"], run.layout, run.rules
    )


@command("load-raw", ROOT_OPTIONS | DATA_OPTIONS | COMPANY_OPTIONS)
def _load_raw(run: RunContext) -> DataFrame:
    """Read the raw datasets into a typed table."""
    return collect.load_raw_posts(run.spark, run.layout, run.datasets)


@command("export-raw", ROOT_OPTIONS | DATA_OPTIONS)
def _export_raw(run: RunContext) -> DataFrame:
    """Write the stored posts as raw datasets."""
    return collect.export_raw_posts(run.inputs["posts"], run.layout)


@command("audit-ids", RAW_FILE_OPTIONS)
def _audit_ids(run: RunContext) -> DataFrame:
    """List the raw records that have no parseable id."""
    return audits.find_null_id_rows(run.raw_fields())


@command("audit-files", RAW_FILE_OPTIONS)
def _audit_files(run: RunContext) -> DataFrame:
    """Count each raw file's malformed, multi-line and damaged records."""
    return audits.audit_raw_files(run.raw_fields())


@command("locate", ROOT_OPTIONS | DATA_OPTIONS | COMPANY_OPTIONS)
def _locate(run: RunContext) -> DataFrame:
    """Look up missing locations for raw posts from their authors' profiles."""
    return repair.locate_collected_posts(
        run.inputs.assignments(), run.layout, run.datasets
    )


@command("repair-parents", ROOT_OPTIONS | DATA_OPTIONS | COMPANY_OPTIONS)
def _repair_parents(run: RunContext) -> DataFrame:
    """Restore the parent ids that raw files hold as floating-point numbers."""
    return repair.repair_parent_ids(run.inputs["posts"], run.layout, run.datasets)


@command("compact", COMPACTION_OPTIONS)
def _compact(run: RunContext) -> DataFrame:
    """Compact a keyed table's changes into a snapshot and list the expired directories."""
    table = KeyedTable.find(run.spark, run.options.path)
    if not table:
        raise SystemExit(f"Nothing has been merged into {run.options.path}")
    return run.spark.createDataFrame(
        zip(table.compact(run.options.keep_snapshots)), "expired STRING"
    )


@command("upsert-posts", ROOT_OPTIONS | PAGE_OPTIONS | RULE_OPTIONS)
def _upsert_posts(run: RunContext) -> DataFrame:
    """Upsert the posts from new pages into the post table."""
    pages_df = read_search_pages(run.spark, run.options.pages)
    return upsert.upsert_posts(pages_df, run.layout, run.rules)


@command("upsert-users", ROOT_OPTIONS | DATA_OPTIONS)
def _upsert_users(run: RunContext) -> DataFrame:
    """Upsert the authors of the stored posts into the user table."""
    return upsert.upsert_users(run.inputs["posts"], run.layout)


@command("score", ROOT_OPTIONS | COMPANY_OPTIONS | CLASSIFIER_OPTIONS | EXPORT_OPTIONS)
def _score(run: RunContext) -> DataFrame:
    """Score the raw datasets, store their sentiments, and export a CSV file or folder for each."""
    export_mode = run.options.export
    return score.score_datasets(
        run.spark, run.layout, run.datasets, run.classifier, export_mode
    )


@command("trial", {"dataset": {}} | ROOT_OPTIONS | CLASSIFIER_OPTIONS | ROWS)
def _trial(run: RunContext) -> DataFrame:
    """Score the first posts of one raw dataset."""
    dataset = run.options.dataset
    num_rows = run.options.rows
    return score.score_trial(run.spark, run.layout, dataset, run.classifier, num_rows)


@command("load-sentiments", ROOT_OPTIONS | DATA_OPTIONS | COMPANY_OPTIONS)
def _load_sentiments(run: RunContext) -> DataFrame:
    """Load the sentiment table from an external classifier's responses."""
    return score.load_sentiments(
        run.inputs["model_outputs"], run.layout, run.options.companies
    )


@command("score-missing", ROOT_OPTIONS | CLASSIFIER_OPTIONS)
def _score_missing(run: RunContext) -> DataFrame:
    """Score the stored posts that are missing from the sentiment table."""
    return score.score_missing(run.inputs["posts"], run.layout, run.classifier)


@command("enrich", ROOT_OPTIONS | DATA_OPTIONS | COMPANY_OPTIONS)
def _enrich(run: RunContext) -> DataFrame:
    """Join the raw datasets to their locations and topics."""
    return publish.enrich_datasets(run.inputs.assignments(), run.layout, run.datasets)


@command("enrich-stored", ROOT_OPTIONS | DATA_OPTIONS | COMPANY_OPTIONS)
def _enrich_stored(run: RunContext) -> DataFrame:
    """Join the archive's stored posts to their locations and topics."""
    posts_df = run.inputs["posts"]
    assignments = run.inputs.assignments()
    return publish.enrich_companies(
        posts_df, assignments, run.layout, run.options.companies
    )


@command(
    "publish", ROOT_OPTIONS | COMPANY_OPTIONS | STORE_OPTIONS | TABLE | MODE_OPTIONS
)
def _publish(run: RunContext) -> DataFrame:
    """Merge processed posts and sentiments into the SQL serving table."""
    companies = run.options.companies
    table = run.options.table
    mode = run.options.mode
    return publish.publish_posts(
        run.spark, run.layout, run.store, companies, table, mode
    )


@command(
    "republish",
    ROOT_OPTIONS | CLASSIFIER_OPTIONS | STORE_OPTIONS | TABLE | {"company": {}},
)
def _republish(run: RunContext) -> DataFrame:
    """Rescore one company's processed posts and replace its serving rows."""
    company = run.options.company
    table = run.options.table
    processed_df = publish.get_processed_table(run.spark, run.layout).read([company])
    return publish.republish_company(
        processed_df, run.layout, run.store, company, run.classifier, table
    )


@command("load-model", ROOT_OPTIONS | DATA_OPTIONS | STORE_OPTIONS)
def _load_model(run: RunContext) -> DataFrame:
    """Load the five SQL tables of the relational model."""
    posts_df = run.inputs["posts"]
    assignments = run.inputs.assignments()
    sentiments_df = score.get_sentiment_table(run.spark, run.layout).read()
    return publish.load_serving_model(
        posts_df, sentiments_df, assignments, run.layout, run.store
    )


@command(
    "dashboard",
    ROOT_OPTIONS | COMPANY_OPTIONS | STORE_OPTIONS | TABLE | IMPORTED_OPTIONS,
)
def _dashboard(run: RunContext) -> DataFrame:
    """Refresh the dashboard's reports from the serving table."""
    companies = run.options.companies
    table = run.options.table
    imported = run.options.imported
    return publish.refresh_dashboard(run.layout, run.store, companies, table, imported)


@command("audiences", ROOT_OPTIONS | DATA_OPTIONS)
def _audiences(run: RunContext) -> DataFrame:
    """Store daily sketches of the authors and estimate audience sizes from them."""
    return audience.estimate_audiences(run.inputs["posts"], run.layout)


@command(
    "train",
    {"model": {"choices": ("sentiment", "polarity", "topic")}}
    | ROOT_OPTIONS
    | DATA_OPTIONS,
)
def _train(run: RunContext) -> DataFrame:
    """Train a model on the posts, save it with its test metrics, and apply it."""
    inputs = run.inputs
    current_posts_df = run.inputs.current_posts()
    if run.options.model == "sentiment":
        return train.train_sentiment(
            current_posts_df, inputs["hand_labels"], run.layout
        )
    if run.options.model == "polarity":
        return train.distill_polarity(current_posts_df, inputs.sentiments(), run.layout)
    return train.predict_topics(
        current_posts_df, inputs["post_topics"], inputs["topics"], run.layout
    )


@command(
    "stream",
    STREAM_OPTIONS | ROOT_OPTIONS | RULE_OPTIONS | CLASSIFIER_OPTIONS | STORE_OPTIONS,
)
def _stream(run: RunContext) -> DataFrame:
    """Run a streaming job on the data that has arrived since its last run."""
    job = STREAM_JOBS[run.options.name](run)
    if run.options.interval:
        job.start(run.options.interval)
        run.spark.streams.awaitAnyTermination()
    else:
        job.catch_up()
    return job.result()


@command(
    "query",
    DATA_OPTIONS | {"name": {"choices": available_queries(), "metavar": "name"}},
)
def _query(run: RunContext) -> DataFrame:
    """Run a predefined query on an archive."""
    return available_queries()[run.options.name](run.spark, run.inputs.path)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per registered command."""
    parser = argparse.ArgumentParser(prog="postlens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(function=handler)
        for flag, kwargs in options.items():
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then show or write its result."""
    options = build_parser().parse_args(argv)
    result_df = options.function(RunContext(build_session(), options))
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.show, truncate=60)
