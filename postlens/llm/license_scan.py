"""Detect licence notices with a positional index of rare words, using only DataFrame functions.

The index stores the offsets of each template's words with the highest inverse document frequency
(IDF). When a file contains such a word, subtracting the offset from its position gives the implied
start of the template. Hits that agree on that start form one candidate match, which is accepted
only if all of the template's key phrases are also present.

Words are ranked by IDF per template rather than per file, so no notice is missed in a file that
contains many. Texts are read once and never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_prepend,
    array_remove,
    array_repeat,
    array_size,
    broadcast,
    col,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    explode,
    inline_outer,
    isnull,
    least,
    length,
    lit,
    log1p,
    lower,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from postlens.llm.license_templates import TEMPLATES, LicenseTemplate
from postlens.llm.tables import sanitize_text
from postlens.sources.workspace import materialize

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Shorter words are common in any text, even if few templates contain them.
_MIN_WORD_LENGTH = 5


def build_template_index(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    max_rare_words: int = 8,
) -> DataFrame:
    """Build each template's postings: ``word``, ``offset`` and ``weight`` (normalised to sum to 1).

    Postings cover the rarer half of the template's words, up to ``max_rare_words``, plus the rarest
    word of each key phrase. These anchor words also carry the ``phrase`` and their position in it
    (``place``).
    """
    if not templates or not all("[" in template.text for template in templates):
        raise ValueError("There must be templates, and each needs a key phrase")
    template_array = array(
        *(lit([template.label, template.text]) for template in templates)
    )
    template_rows = spark.range(1, numPartitions=1).select(
        posexplode(template_array).alias("template", "item")
    )
    # Splitting on brackets puts the key phrases at odd indices.
    parts = template_rows.select(
        "template",
        col("item")[0].alias("label"),
        posexplode(split(col("item")[1], r"[\[\]]")).alias("part", "text"),
    ).withColumn("phrase", array_remove(_tokenize_with_padding(col("text")), ""))
    words = parts.select("*", posexplode("phrase").alias("place", "word"))

    template_window = Window.partitionBy("template")
    doc_frequency = size(collect_set("template").over(Window.partitionBy("word")))
    rarity_order = [desc("idf"), length("word").desc(), "part", "place"]
    is_rarest = (
        row_number().over(Window.partitionBy("template", "part").orderBy(*rarity_order))
        == 1
    )
    max_rank = least(lit(max_rare_words), count("*").over(template_window) / 2)
    ranked = words.withColumn("idf", log1p(len(templates) / doc_frequency)).withColumns(
        {
            "offset": row_number().over(template_window.orderBy("part", "place")) - 1,
            "anchor": is_rarest & (col("part") % 2 == 1),
            "rare": row_number().over(template_window.orderBy(*rarity_order))
            <= max_rank,
        }
    )
    is_distinctive = col("rare") & (length("word") >= _MIN_WORD_LENGTH)
    return ranked.where(col("anchor") | is_distinctive).select(
        *("template", "label", "word", "offset", "part", "place"),
        (col("idf") / F.sum("idf").over(template_window)).alias("weight"),
        when(col("anchor"), col("phrase")).alias("phrase"),
        count_if("anchor").over(template_window).alias("phrases"),
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.5,
    position_tolerance: int = 6,
) -> DataFrame:
    """Scan each row's full ``text`` and return its ``doc_id``, ``n_words`` and licence ``matches``.

    Text is split on ASCII punctuation, spaces and control characters, and case is ignored. Each
    match has a ``start`` (the zero-based word position of the template's first key phrase), the
    ``template`` index, its ``label`` and a ``score``: the total weight of its rare words found
    within ``position_tolerance`` words of their expected positions. Matches may overlap, and are
    sorted by start, then by template.

    Null and empty texts have no words or matches. Null ids and duplicate rows are allowed.
    """
    # The index is small: a few rows per template, and the templates already fit in driver memory.
    index = materialize(
        build_template_index(docs.sparkSession, templates), "license-index"
    )
    rare_words, max_phrase_length = index.agg(
        collect_set("word"), F.max(array_size("phrase"))
    ).first()
    file_key = struct("doc_id", xxhash64(sanitize_text("text")).alias("content")).alias(
        "file"
    )
    tokenized = docs.select(
        file_key, _tokenize_with_padding(sanitize_text("text")).alias("words")
    )
    occurrences = tokenized.select(
        "file",
        (size("words") - 2).cast("bigint").alias("n_words"),
        _extract_rare_word_contexts(col("words"), rare_words, max_phrase_length).alias(
            "sightings"
        ),
    ).select("file", "n_words", inline_outer("sightings"))
    hits = _lookup_postings(occurrences, index).repartition("file")

    origin_window = (
        Window.partitionBy("file", "template")
        .orderBy("origin")
        .rangeBetween(-position_tolerance, position_tolerance)
    )
    aligned_hits = sort_array(
        collect_set(struct("offset", "weight")).over(origin_window)
    )
    score = F.round(
        aggregate(aligned_hits, lit(0.0), lambda acc, hit: acc + hit.weight), 6
    )
    has_all_phrases = size(collect_set("verified_part").over(origin_window)) == col(
        "phrases"
    )
    scored = hits.withColumns({"score": score, "complete": has_all_phrases})
    is_match = (
        (col("verified_part") == 1) & col("complete") & (col("score") >= min_score)
    )
    match = when(is_match, struct("start", "template", "label", "score"))
    results = scored.groupBy("file", "n_words").agg(
        sort_array(collect_set(match)).alias("matches"),
        count_if(isnull("template")).cast("int").alias("rows"),
    )
    doc_id = explode(array_repeat("file.doc_id", col("rows"))).alias("doc_id")
    return results.select(doc_id, "n_words", "matches")


def _tokenize_with_padding(text: Column) -> Column:
    """Split text into lowercase words, padded with one empty string at each end."""
    return split(concat(lit(" "), lower(text), lit(" ")), _SEPARATORS)


def _extract_rare_word_contexts(
    words: Column, rare_words: Sequence[str], context_size: int
) -> Column:
    """Return each rare word with its context. The leading empty token is a per-file sentinel."""
    rare_indices = transform(
        words, lambda word, index: when(word.isin(*rare_words), index)
    )

    def build_occurrence(index: Column) -> Column:
        num_before = least(index, lit(context_size))
        return struct(
            (index - 1).alias("position"),
            words[index].alias("word"),
            num_before.alias("before"),
            F.slice(words, index - num_before + 1, num_before + context_size).alias(
                "context"
            ),
        )

    return transform(array_prepend(array_compact(rare_indices), 0), build_occurrence)


def _lookup_postings(occurrences: DataFrame, index: DataFrame) -> DataFrame:
    """Join occurrences to postings, computing the template's ``origin`` and verifying key phrases."""
    phrase_start = col("before") - col("place") + 1
    candidate_phrase = when(
        phrase_start > 0, F.slice("context", phrase_start, array_size("phrase"))
    )
    return occurrences.join(broadcast(index), "word", "left").select(
        *("file", "n_words", "template", "label", "offset", "weight", "phrases"),
        (col("position") - col("offset")).alias("origin"),
        (col("position") - col("place")).cast("bigint").alias("start"),
        when(candidate_phrase == col("phrase"), col("part")).alias("verified_part"),
    )
