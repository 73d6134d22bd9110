"""Validate, load and write one-vs-rest models stored as JSON documents.

A document is a single JSON object with these keys:

``classes``       class index, "0" to "K-1" -> category id
``class_names``   category id -> name
``intercept``     one number per class, ordered by class index
``vocabulary``    feature -> feature index, 0 to V-1
``coefficients``  one block ``{"size": n, "class_coefficients": {feature index: weight}}`` per
                  class. Blocks are matched to classes by position; their keys are ignored.

The functions here take a DataFrame of model files with the columns ``model_name`` and ``model_json``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailshelf.functions.strict_json import is_json_object, parse_standard_json
from trailshelf.sources.scratch import materialize, materialize_with_metric

SECTION_TYPES = {
    "classes": "map<string, bigint>",
    "class_names": "map<string, variant>",
    "intercept": "array<double>",
    "vocabulary": "map<string, bigint>",
    "coefficients": "map<string, struct<size: bigint, class_coefficients: map<string, double>>>",
}

# Sentinel category id for a text that contains none of the model's features.
NO_CATEGORY = -1

_BAD_SHAPE_SQL = """
    mistyped IS NOT NULL
    OR classes IS NULL OR class_names IS NULL OR intercept IS NULL
    OR vocabulary IS NULL OR coefficients IS NULL
    OR exists(concat(map_values(classes), map_values(vocabulary)), number -> number IS NULL)
    OR exists(intercept, number -> number IS NULL OR abs(number) = double('inf'))
    OR exists(map_values(class_names), name -> NOT schema_of_variant(name) <=> 'STRING')
    OR exists(map_values(coefficients), block ->
        block.size IS NULL OR block.class_coefficients IS NULL
        OR exists(map_values(block.class_coefficients), weight -> weight IS NULL OR abs(weight) = double('inf')))
"""
# Accept only canonical integers, so "1", "01" and "+1" cannot be duplicate keys for the same index.
_KEY_AS_INDEX_SQL = "if(string(try_cast(key AS int)) = key, try_cast(key AS int), NULL)"
_CLASS_MISMATCH_SQL = f"""
    size(classes) = 0 OR size(intercept) != size(classes) OR size(coefficients) != size(classes)
    OR sort_array(transform(map_keys(classes), key -> {_KEY_AS_INDEX_SQL})) != sequence(0, size(classes) - 1)
    OR size(array_distinct(map_values(classes))) != size(classes)
    OR exists(map_values(classes), id -> NOT map_contains_key(class_names, string(id)))
"""
_BAD_INDEX_SQL = f"""
    size(vocabulary) = 0
    OR sort_array(map_values(vocabulary)) != sequence(0L, size(vocabulary) - 1L)
    OR exists(map_values(coefficients), block -> exists(map_keys(block.class_coefficients), key ->
        NOT coalesce({_KEY_AS_INDEX_SQL} BETWEEN 0 AND size(vocabulary) - 1, false)))
"""
_VERDICT_SQL = f"""
    CASE WHEN NOT is_object THEN 'malformed'
         WHEN {_BAD_SHAPE_SQL} THEN 'bad_shape'
         WHEN {_CLASS_MISMATCH_SQL} THEN 'class_mismatch'
         WHEN {_BAD_INDEX_SQL} THEN 'bad_index'
         ELSE 'valid' END
"""
_WEIGHT_COUNT_SQL = "aggregate(map_values(coefficients), 0L, (total, block) -> total + size(block.class_coefficients))"
_CLASS_LIST_SQL = """
    sort_array(transform(map_entries(classes), entry -> struct(
        int(entry.key) AS class_idx,
        entry.value AS category_id,
        string(class_names[string(entry.value)]) AS category,
        intercept[int(entry.key)] AS intercept,
        map_values(coefficients)[int(entry.key)].size AS declared_size)))
"""

# ``write_model`` layout: a header line with the other sections and this suffix, one line per block, then "}}".
_HEADER_SUFFIX = ',"coefficients":{'
_BLOCK_LINE_PATTERN = (
    r'\A("(\d{1,9})":\{"size":\d+,"class_coefficients":)(\{[^{}]*\})(\},?)\z'
)


class InvalidModelError(ValueError):
    """Raised when the requested model is missing or its file is invalid."""


class Category(NamedTuple):
    """One class of a model."""

    category_id: int
    name: str
    intercept: float


@dataclass(frozen=True)
class Model:
    """A validated model. The small class list is held on the driver; features and weights are DataFrames.

    ``vocabulary`` has the columns ``feature, feature_idx``. ``coefficients`` has ``class_idx,
    feature_idx, weight`` and is sparse: omitted weights are 0.
    """

    name: str
    fingerprint: str
    classes: tuple[Category, ...]
    feature_count: int
    vocabulary: DataFrame
    coefficients: DataFrame

    @property
    def spark(self) -> SparkSession:
        """The session that the model's DataFrames belong to."""
        return self.vocabulary.sparkSession

    @property
    def class_count(self) -> int:
        """The number of classes, and so the length of every per-class array this model produces."""
        return len(self.classes)

    @cached_property
    def _ids(self) -> Column:
        return F.expr(
            f"array({', '.join(f'{category.category_id}L' for category in self.classes)})"
        )

    @cached_property
    def _names(self) -> Column:
        return F.lit([category.name for category in self.classes])

    def category_id(self, class_idx: Column | str = "class_idx") -> Column:
        """Look up the category id for a class index."""
        return F.get(self._ids, class_idx).alias("category_id")

    def category(self, class_idx: Column | str = "class_idx") -> Column:
        """Look up the category name for a class index."""
        return F.get(self._names, class_idx).alias("category")

    def predicted_id(self) -> Column:
        """Return the predicted category id of a scored text, or ``NO_CATEGORY`` if it has no features."""
        return F.when(F.expr("density > 0"), self.category_id()).otherwise(NO_CATEGORY)

    def class_named(self, column: str) -> Column:
        """Return the index of the first class whose name equals the value of ``column``, or null if none does."""
        return (
            F.nullifzero(F.array_position(self._names, F.col(column))).cast("int") - 1
        )

    def class_table(self) -> DataFrame:
        """Return a DataFrame of ``class_idx, category_id, category``, for reports that list every class."""
        indices_df = self.spark.range(0, self.class_count, numPartitions=1)
        return indices_df.selectExpr("int(id) AS class_idx").select(
            "*", self.category_id(), self.category()
        )


def _parse_section(name: str) -> Column:
    return parse_standard_json("model_json", f"{name} {SECTION_TYPES[name]}")[name]


def _explode_vocabulary(files: DataFrame) -> DataFrame:
    entries_df = files.select("model_name", F.explode(_parse_section("vocabulary")))
    return entries_df.selectExpr(
        "model_name", "key AS feature", "int(value) AS feature_idx"
    )


def _explode_coefficients(files: DataFrame) -> DataFrame:
    return (
        files.select("model_name", F.posexplode(_parse_section("coefficients")))
        .selectExpr(
            "model_name", "pos AS class_idx", "explode(value.class_coefficients)"
        )
        .selectExpr(
            "model_name", "class_idx", "int(key) AS feature_idx", "value AS weight"
        )
    )


def _inspect_model_files(files: DataFrame) -> DataFrame:
    """Return each file's fingerprint and validation result, plus counts and classes for valid files.

    The parse and ``verdict`` are wrapped in generators so Spark does not re-evaluate them per reference.
    """
    schema = (
        ", ".join(f"{name} {dtype}" for name, dtype in SECTION_TYPES.items())
        + ", mistyped string"
    )
    document = parse_standard_json(
        "model_json", schema, columnNameOfCorruptRecord="mistyped"
    )
    return (
        files.select(
            "model_name",
            F.sha2("model_json", 256).alias("fingerprint"),
            is_json_object("model_json").alias("is_object"),
            F.inline(F.array(document)),
        )
        .selectExpr("*", f"explode(array({_VERDICT_SQL})) AS verdict")
        .selectExpr(
            "model_name",
            "verdict",
            "if(verdict = 'valid', bigint(size(classes)), NULL) AS class_count",
            "if(verdict = 'valid', bigint(size(vocabulary)), NULL) AS feature_count",
            f"if(verdict = 'valid', {_WEIGHT_COUNT_SQL}, NULL) AS weight_count",
            f"if(verdict = 'valid', {_CLASS_LIST_SQL}, NULL) AS class_list",
            "fingerprint",
        )
    )


def validate_models(files: DataFrame) -> DataFrame:
    """Return each file's ``verdict`` and, if it is ``valid``, its class, feature and weight counts.

    Failure values, in the order they are checked: ``malformed`` (not a single JSON object),
    ``bad_shape`` (a section is missing or has the wrong type), ``class_mismatch`` (classes are
    inconsistent across sections) and ``bad_index`` (feature indices have gaps or are out of range).
    """
    return _inspect_model_files(files).drop("class_list", "fingerprint")


def _filter_valid_files(files: DataFrame) -> DataFrame:
    return files.join(
        _inspect_model_files(files).filter("verdict = 'valid'"),
        "model_name",
        "left_semi",
    )


def extract_model_classes(files: DataFrame) -> DataFrame:
    """Return the classes of each valid model: index, category id, name, intercept and declared size."""
    return _inspect_model_files(files).selectExpr("model_name", "inline(class_list)")


def extract_model_vocabulary(files: DataFrame) -> DataFrame:
    """Return the features and feature indices of each valid model."""
    return _explode_vocabulary(_filter_valid_files(files))


def extract_model_coefficients(files: DataFrame) -> DataFrame:
    """Return the stored weights of each valid model, by class and feature index."""
    return _explode_coefficients(_filter_valid_files(files))


def load_model(files: DataFrame, name: str) -> Model:
    """Load a model by name. Raises ``InvalidModelError`` if it is missing or invalid."""
    model_df = files.filter(F.col("model_name") == name)
    summaries = _inspect_model_files(model_df).collect()
    if len(summaries) != 1:
        raise InvalidModelError(
            f"Expected one model document for {name!r}, found {len(summaries)}"
        )
    summary = summaries[0]
    if summary.verdict != "valid":
        raise InvalidModelError(f"Model {name!r} is not valid: {summary.verdict}")
    classes = tuple(
        Category(row.category_id, row.category, row.intercept)
        for row in summary.class_list
    )
    vocabulary_df = _explode_vocabulary(model_df).drop("model_name")
    coefficients_df = _explode_coefficients(model_df).drop("model_name")
    return Model(
        name,
        summary.fingerprint,
        classes,
        summary.feature_count,
        vocabulary_df,
        coefficients_df,
    )


def list_valid_model_names(files: DataFrame) -> list[str]:
    """Return the names of the models that pass validation."""
    return [
        row.model_name
        for row in _inspect_model_files(files)
        .filter("verdict = 'valid'")
        .select("model_name")
        .collect()
    ]


def read_model(spark: SparkSession, path: str) -> Model:
    """Load a model from a JSON file or from a directory written by ``write_model``."""
    if model := _try_load_model_by_lines(spark.read.text(path), path):
        return model
    document_df = spark.read.text(path, wholetext=True)
    return load_model(
        document_df.select(
            F.lit(path).alias("model_name"), F.col("value").alias("model_json")
        ),
        path,
    )


def _try_load_model_by_lines(lines: DataFrame, name: str) -> Model | None:
    """Load a model one block at a time. Return None if it is invalid or not in the ``write_model`` layout.

    Weights are validated as rows. The rest is validated as an outline: the document with its weights removed.
    """
    header_check = lines.select(F.col("value").endswith(_HEADER_SUFFIX)).first()
    if not (header_check and header_check[0]) or len(lines.inputFiles()) != 1:
        return None
    class_idx = (
        F.regexp_extract("value", _BLOCK_LINE_PATTERN, 2)
        .try_cast("int")
        .alias("class_idx")
    )
    line_order = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id()
    ).alias("place")
    outline_df = (
        lines.select(
            line_order,
            class_idx,
            F.regexp_replace("value", _BLOCK_LINE_PATTERN, "$1{}$4").alias("text"),
        )
        .selectExpr("sort_array(collect_list(struct(place, class_idx, text))) AS lines")
        .filter(
            "lines.class_idx = concat(array(NULL), sequence(0, size(lines) - 3), array(NULL))"
        )
        .filter(
            f"endswith(get(lines, 0).text, '{_HEADER_SUFFIX}') AND try_element_at(lines, -1).text = '}}}}'"
        )
        .select(
            F.lit(name).alias("model_name"),
            F.array_join("lines.text", "\n").alias("model_json"),
        )
    )
    try:
        model = load_model(materialize(outline_df, "model-outline"), name)
    except InvalidModelError:
        return None

    weights_json = F.concat(
        F.lit('{"weights":'),
        F.regexp_extract("value", _BLOCK_LINE_PATTERN, 3),
        F.lit("}"),
    )
    weights = F.when(
        is_json_object("listed"),
        parse_standard_json("listed", "weights map<string, double>")["weights"],
    )
    coefficients_df = (
        lines.select(class_idx, F.explode(F.array(weights_json)).alias("listed"))
        .filter("class_idx IS NOT NULL")
        .select(
            "class_idx",
            F.explode(F.coalesce(weights, F.expr("map('unreadable', double(NULL))"))),
        )
        .selectExpr(
            "class_idx", f"{_KEY_AS_INDEX_SQL} AS feature_idx", "value AS weight"
        )
    )
    is_valid = f"feature_idx BETWEEN 0 AND {model.feature_count - 1} AND abs(weight) < double('inf')"
    metrics_sql = f"struct(count_if(({is_valid}) IS NOT TRUE), bit_xor(xxhash64(class_idx, feature_idx, weight)))"
    coefficients_df, (invalid_count, checksum) = materialize_with_metric(
        coefficients_df, "model-weights", metrics_sql
    )
    return (
        None
        if invalid_count
        else replace(
            model,
            fingerprint=f"{model.fingerprint}:{checksum}",
            coefficients=coefficients_df,
        )
    )


def write_model(model: Model, folder: str) -> None:
    """Write a model as the only file in a new ``folder``. An existing model is never overwritten.

    The format is a single JSON value, so one task writes it, line by line. Each class's block has
    its own line, so neither this function nor ``read_model`` needs all the weights in memory at once.
    """
    ids, names, intercepts = (F.lit(list(values)) for values in zip(*model.classes))
    sections = F.struct(
        F.map_from_arrays(F.expr(f"sequence(0, {model.class_count - 1})"), ids).alias(
            "classes"
        ),
        F.map_from_arrays(ids, names).alias("class_names"),
        intercepts.alias("intercept"),
        F.expr(
            "map_from_entries(sort_array(collect_list(struct(feature, feature_idx))))"
        ).alias("vocabulary"),
    )
    header_df = model.vocabulary.select(F.to_json(sections).alias("closed")).selectExpr(
        "-1 AS class_idx",
        f"left(closed, length(closed) - 1) || '{_HEADER_SUFFIX}' AS line",
    )
    weight_entries = "sort_array(collect_list(struct(feature_idx, weight)) FILTER (WHERE feature_idx IS NOT NULL))"
    block_json = F.expr(
        "to_json(struct(size(weights) AS size, weights AS class_coefficients))"
    )
    block_suffix = F.when(F.col("class_idx") < model.class_count - 1, ",").otherwise(
        "\n}}"
    )
    blocks_df = (
        model.coefficients.unionByName(
            model.class_table().select("class_idx"), allowMissingColumns=True
        )
        .groupBy("class_idx")
        .agg(F.expr(f"map_from_entries({weight_entries}) AS weights"))
        .select(
            "class_idx",
            F.concat(
                F.format_string('"%s":', "class_idx"), block_json, block_suffix
            ).alias("line"),
        )
    )
    header_df.unionByName(blocks_df).repartition(1).sortWithinPartitions(
        "class_idx"
    ).select("line").write.text(folder)
