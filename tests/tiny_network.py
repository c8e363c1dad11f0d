"""Build a synthetic ONNX model directory for tests.

The model is an embedding bag whose logits are log(1 + sum of word weights). Its output order
deliberately differs from the library's class order. The protobuf messages are encoded by hand,
using the ONNX field numbers, so the tests don't depend on the ``onnx`` package.
"""

import json
from pathlib import Path

import numpy as np
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers, processors

OUTPUT_LABELS = ("negative", "neutral", "positive")
SPECIAL_TOKENS = ("[PAD]", "[UNK]", "[CLS]", "[SEP]")
FLOAT, INT64 = 1, 7


def export_onnx_model(
    term_weights: dict[str, tuple[int, int, int]], model_dir: Path
) -> None:
    """Write the model, tokenizer and config from (positive, neutral, negative) weights per term."""
    embeddings = [(0, 0, 0)] * len(SPECIAL_TOKENS) + [
        weights[::-1] for weights in term_weights.values()
    ]
    config = {
        "id2label": {index: label.upper() for index, label in enumerate(OUTPUT_LABELS)}
    }
    (model_dir / "model.onnx").write_bytes(
        _encode_embedding_bag_model(np.array(embeddings, np.float32))
    )
    _tokenizer([*SPECIAL_TOKENS, *term_weights]).save(str(model_dir / "tokenizer.json"))
    (model_dir / "config.json").write_text(json.dumps(config))


def _tokenizer(tokens: list[str]) -> Tokenizer:
    vocab = {token: token_id for token_id, token in enumerate(tokens)}
    tokenizer = Tokenizer(models.WordLevel(vocab, unk_token="[UNK]"))
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(r"[^\p{L}\p{N}]+"), "removed")
    tokenizer.post_processor = processors.BertProcessing(
        ("[SEP]", vocab["[SEP]"]), ("[CLS]", vocab["[CLS]"])
    )
    return tokenizer


def _encode_embedding_bag_model(weights: np.ndarray) -> bytes:
    nodes = [
        _encode_node("Gather", ["weights", "input_ids"], "embedded"),
        _encode_node("ReduceSum", ["embedded", "token_axis"], "summed"),
        _encode_node("Squeeze", ["summed", "token_axis"], "flat"),
        _encode_node("Add", ["flat", "one"], "smoothed"),
        _encode_node("Log", ["smoothed"], "logits"),
    ]
    initializers = [
        _encode_tensor("weights", FLOAT, weights),
        _encode_tensor("token_axis", INT64, np.array([1], np.int64)),
        _encode_tensor("one", FLOAT, np.array([1], np.float32)),
    ]
    graph = _encode_message(
        *((1, node) for node in nodes),
        (2, "embedding_bag"),
        *((5, initializer) for initializer in initializers),
        (11, _encode_matrix_value_info("input_ids", INT64, "tokens")),
        (12, _encode_matrix_value_info("logits", FLOAT, "classes")),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 17))))


def _encode_node(op_type: str, inputs: list[str], output: str) -> bytes:
    return _encode_message(*((1, name) for name in inputs), (2, output), (4, op_type))


def _encode_tensor(name: str, data_type: int, values: np.ndarray) -> bytes:
    dims = ((1, size) for size in values.shape)
    return _encode_message(*dims, (2, data_type), (8, name), (9, values.tobytes()))


def _encode_matrix_value_info(name: str, elem_type: int, column_dim: str) -> bytes:
    shape = _encode_message(
        (1, _encode_message((2, "windows"))), (1, _encode_message((2, column_dim)))
    )
    return _encode_message(
        (1, name),
        (2, _encode_message((1, _encode_message((1, elem_type), (2, shape))))),
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
