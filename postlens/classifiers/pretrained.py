"""Pretrained neural classifiers. Their dependencies are optional and imported only on executors.

Networks have a maximum sequence length. Longer texts are split into windows that cover the whole
text, and their probabilities are the length-weighted mean over those windows.
"""

import json
from collections.abc import Callable, Mapping
from functools import partial
from pathlib import Path, PurePosixPath

import numpy as np
from pyspark import SparkFiles, TaskContext
from pyspark.sql import SparkSession

from postlens.classifiers.batches import Classifier, model_classifier
from postlens.schema import SENTIMENT_CLASSES

# The public multilingual checkpoint that the default label thresholds were chosen for.
DEFAULT_CHECKPOINT = "lxyuan/distilbert-base-multilingual-cased-sentiments-student"
MAX_TOKENS = 512
WINDOW_BATCH_SIZE = 32

# Maps token ids and their attention mask to one row of logits per window.
Network = Callable[[np.ndarray, np.ndarray], np.ndarray]


def onnx_classifier(
    spark: SparkSession, model_dir: str, max_tokens: int = MAX_TOKENS
) -> Classifier:
    """A classifier from a folder with ``model.onnx``, ``tokenizer.json`` and ``config.json``.

    The folder may be on any Hadoop file system. Spark copies it to each executor once, under its
    own name, so two models in one application need folders with different names.
    """
    spark.sparkContext.addFile(model_dir, recursive=True)
    name = PurePosixPath(model_dir).name
    return model_classifier(partial(_load_onnx, name, max_tokens), spread=True)


def transformers_classifier(
    checkpoint: str = DEFAULT_CHECKPOINT, max_tokens: int = MAX_TOKENS
) -> Classifier:
    """Build a classifier from a checkpoint that each executor can load with ``transformers``."""
    return model_classifier(
        partial(_load_transformers, checkpoint, max_tokens), spread=True
    )


class WindowedModel:
    """A ``Model`` that wraps a network, its ``tokenizers.Tokenizer`` and its id-to-label map."""

    def __init__(self, network: Network, tokenizer, labels: Mapping, max_tokens: int):
        label_to_index = {label.lower(): int(index) for index, label in labels.items()}
        if set(label_to_index) != set(SENTIMENT_CLASSES):
            raise LookupError(
                f"The network's classes are {sorted(label_to_index)}, not {SENTIMENT_CLASSES}"
            )
        self._outputs = [label_to_index[name] for name in SENTIMENT_CLASSES]
        self._network = network
        self._tokenizer = tokenizer
        self._pad_id = (tokenizer.padding or {}).get("pad_id", 0)
        tokenizer.no_padding()
        # The tokenizer returns tokens beyond this length as overflow windows.
        tokenizer.enable_truncation(max_tokens)

    def __call__(self, texts: list[str]) -> np.ndarray:
        windows = [
            (text_index, window.ids)
            for text_index, encoding in enumerate(self._tokenizer.encode_batch(texts))
            for window in (encoding, *encoding.overflowing)
        ]
        if not all(ids for _, ids in windows):
            raise ValueError("text has no tokens")
        # Batch windows of similar length together to minimize padding.
        windows.sort(key=lambda window: len(window[1]))
        totals = np.zeros((len(texts), len(SENTIMENT_CLASSES)))
        for start in range(0, len(windows), WINDOW_BATCH_SIZE):
            text_indices, ids = zip(*windows[start : start + WINDOW_BATCH_SIZE])
            np.add.at(totals, list(text_indices), self._weighted_probabilities(ids))
        return totals / totals.sum(axis=1, keepdims=True)

    def _weighted_probabilities(self, windows: tuple[list[int], ...]) -> np.ndarray:
        lengths = np.array([[len(ids)] for ids in windows])
        mask = np.arange(lengths.max()) < lengths
        padded_ids = np.full(mask.shape, self._pad_id, dtype=np.int64)
        padded_ids[mask] = np.concatenate(windows)
        logits = self._network(padded_ids, mask.astype(np.int64))[
            :, self._outputs
        ].astype(float)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return lengths * exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _load_onnx(name: str, max_tokens: int) -> WindowedModel:
    import onnxruntime
    from tokenizers import Tokenizer

    model_dir = Path(SparkFiles.get(name))
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = TaskContext.get().cpus()
    session = onnxruntime.InferenceSession(
        str(model_dir / "model.onnx"), options, providers=["CPUExecutionProvider"]
    )
    input_names = [model_input.name for model_input in session.get_inputs()]

    def compute_logits(ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        inputs = {
            "input_ids": ids,
            "attention_mask": mask,
            "token_type_ids": np.zeros_like(ids),
        }
        return session.run(None, {name: inputs[name] for name in input_names})[0]

    tokenizer = Tokenizer.from_file(str(model_dir / "tokenizer.json"))
    labels = json.loads((model_dir / "config.json").read_bytes())["id2label"]
    return WindowedModel(compute_logits, tokenizer, labels, max_tokens)


def _load_transformers(checkpoint: str, max_tokens: int) -> WindowedModel:
    import torch
    from transformers import AutoModelForSequenceClassification, AutoTokenizer

    torch.set_num_threads(TaskContext.get().cpus())
    device = "cuda" if torch.cuda.is_available() else "cpu"
    model = (
        AutoModelForSequenceClassification.from_pretrained(checkpoint).to(device).eval()
    )

    def compute_logits(ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        with torch.inference_mode():
            input_ids, attention_mask = (
                torch.from_numpy(array).to(device) for array in (ids, mask)
            )
            return (
                model(input_ids=input_ids, attention_mask=attention_mask)
                .logits.cpu()
                .numpy()
            )

    tokenizer = AutoTokenizer.from_pretrained(checkpoint).backend_tokenizer
    return WindowedModel(compute_logits, tokenizer, model.config.id2label, max_tokens)
