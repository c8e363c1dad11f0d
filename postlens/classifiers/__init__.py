"""Pluggable sentiment classifiers.

``model_classifier`` wraps any Python model, ``term_classifier`` uses a table of term weights, and
``onnx_classifier`` and ``transformers_classifier`` use a pretrained neural network.
"""

from postlens.classifiers.batches import Classifier, Model, model_classifier
from postlens.classifiers.pretrained import onnx_classifier, transformers_classifier
from postlens.classifiers.terms import term_classifier

__all__ = [
    "Classifier",
    "Model",
    "model_classifier",
    "onnx_classifier",
    "term_classifier",
    "transformers_classifier",
]
