"""Infer the product categories of online stores from their breadcrumb trails, using Spark."""

from trailshelf.analysis import Analysis, analyze
from trailshelf.operators.classifier import Classifier
from trailshelf.operators.lexicon import Lexicon, lemmatize, tokenize
from trailshelf.session import create_session
from trailshelf.sources.exports import InvalidLineError, read_breadcrumbs
from trailshelf.sources.model_files import (
    InvalidModelError,
    Model,
    read_model,
    write_model,
)

__all__ = [
    "Analysis",
    "Classifier",
    "InvalidLineError",
    "InvalidModelError",
    "Lexicon",
    "Model",
    "analyze",
    "create_session",
    "lemmatize",
    "read_breadcrumbs",
    "read_model",
    "tokenize",
    "write_model",
]
