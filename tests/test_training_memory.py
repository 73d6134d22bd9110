"""Tests for training memory usage: a few vectors per problem and one class of a model file at a time."""

from __future__ import annotations

import json
import tracemalloc

import numpy as np
import pytest

from tests.comparing import collect_sorted_rows
from tests.examples import MODEL
from trailshelf.sources import model_files
from trailshelf.sources.model_files import InvalidModelError, read_model, write_model


def test_saved_model_is_parsed_per_class_and_validated(
    spark, classifier, tmp_path, monkeypatch
):
    write_model(classifier.model, str(tmp_path / "model"))
    (model_path,) = (tmp_path / "model").glob("part-*")
    assert json.loads(model_path.read_text()) == MODEL

    parsed_documents = []

    def spy_load_model(files_df, name, original_load_model=model_files.load_model):
        parsed_documents.append(json.loads(files_df.first().model_json))
        return original_load_model(files_df, name)

    monkeypatch.setattr(model_files, "load_model", spy_load_model)
    assert collect_sorted_rows(
        read_model(spark, str(model_path)).coefficients
    ) == collect_sorted_rows(classifier.model.coefficients)
    (model_metadata,) = parsed_documents
    assert not any(
        block["class_coefficients"] for block in model_metadata["coefficients"].values()
    )

    # Simulate corruption with a weight whose feature index is not in the vocabulary.
    (tmp_path / "damaged.json").write_text(
        model_path.read_text().replace('"9":0.25', '"10":0.25')
    )
    with pytest.raises(InvalidModelError, match="bad_index"):
        read_model(spark, str(tmp_path / "damaged.json"))
