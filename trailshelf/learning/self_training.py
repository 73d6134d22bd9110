"""Self-training: extend a model's vocabulary using word co-occurrence in pseudo-labelled trails."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailshelf.learning.labels import score_labelled
from trailshelf.learning.training import train_models
from trailshelf.operators.classifier import Classifier
from trailshelf.operators.joins import join_lookup
from trailshelf.operators.trails import TRAIL_COLUMN, drop_empty_text
from trailshelf.sources.model_files import Model, write_model
from trailshelf.sources.scratch import materialize, materialize_with_metric, release

# A strongly regularized student is less confident than its teacher and soon stops producing pseudo-labels.
_LOSS_WEIGHT = 10
# A student initialized from the teacher's weights is already confident, and should not overfit noisy labels.
_EXTENDING_LOSS_WEIGHT = 3
_VALIDATION_FILTER = "pmod(xxhash64(label_id), 5) = 0"

_REPORT_SCHEMA = (
    "generation int, learned_from string, features bigint, new_features bigint, unlabelled_trails bigint, "
    "readable_trails bigint, confident_trails bigint, validation_rows bigint, validation_accuracy double, "
    "held_out_rows bigint, accuracy double"
)


class _Report(NamedTuple):
    generation: int
    learned_from: str
    features: int
    new_features: int
    unlabelled_trails: int
    readable_trails: int
    confident_trails: int
    validation_rows: int
    validation_accuracy: float | None
    held_out_rows: int
    accuracy: float | None

    @property
    def merit(self) -> float:
        return self.validation_accuracy or 0.0


def self_train(
    training: DataFrame,
    held_out: DataFrame,
    trails: DataFrame,
    teacher: Classifier,
    folder: str,
    min_confidence: float = 0.7,
    min_gain: float = 0.005,
) -> DataFrame:
    """Train successive model generations, write each to ``folder/generation-N``, and return their metrics.

    Generation 0 is ``teacher``, and generation 1 is a baseline trained on the labels alone. Later
    generations also train on pseudo-labels: distinct unlabelled ``trails`` that the teacher or the
    previous generation classifies confidently, excluding conflicts. Per class, the total pseudo-label
    weight is capped at that of the labels. These generations extend the teacher: they add stems and pairs
    to its vocabulary and keep its weights for features absent from the training data. Category ids are preserved.

    A fifth of ``training`` is reserved for validation. Training stops when validation accuracy improves
    by no more than ``min_gain``. The best generation (the latest on ties) is marked ``chosen``. Unless that
    is the teacher, it is refit with the validation labels included, giving the final model to deploy.
    ``held_out`` is not used for training or model selection, so its ``accuracy`` is unbiased.
    """
    spark = trails.sparkSession
    labelled_texts = (
        training.select(TRAIL_COLUMN).union(held_out.select(TRAIL_COLUMN)).distinct()
    )
    unlabelled = (
        drop_empty_text(trails)
        .select(TRAIL_COLUMN)
        .distinct()
        .join(labelled_texts, TRAIL_COLUMN, "left_anti")
    )
    unlabelled = materialize(unlabelled, "unlabelled")
    validation = training.filter(_VALIDATION_FILTER).selectExpr(
        TRAIL_COLUMN, "label", "1d AS weight"
    )
    labels = training.filter(f"NOT {_VALIDATION_FILTER}").selectExpr(
        TRAIL_COLUMN, "label", "1d AS weight"
    )
    reports: list[_Report] = []
    training_inputs: dict[int, tuple[DataFrame, Model | None]] = {}

    def evaluate_generation(
        classifier: Classifier, learned_from: str, validation_set: DataFrame
    ) -> DataFrame:
        model = classifier.model
        # Run the scoring jobs sequentially, since each broadcasts its own copy of the model.
        pseudo_labels, trail_counts = _guess(unlabelled, classifier, min_confidence)
        validation_metrics = _accuracy(validation_set, classifier)
        held_out_metrics = _accuracy(held_out, classifier)
        new_features = model.vocabulary.join(
            teacher.model.vocabulary, "feature", "left_anti"
        ).count()
        metrics = (
            model.feature_count,
            new_features,
            *trail_counts,
            *validation_metrics,
            *held_out_metrics,
        )
        reports.append(_Report(len(reports), learned_from, *metrics))
        return pseudo_labels

    def train_generation(
        examples: DataFrame,
        base_model: Model | None,
        learned_from: str,
        validation_set: DataFrame,
    ) -> DataFrame | None:
        """Train, write and evaluate the next generation. Return its pseudo-labels, or None if no model was trained."""
        loss_weight = _LOSS_WEIGHT if base_model is None else _EXTENDING_LOSS_WEIGHT
        models = train_models(
            examples,
            teacher.lexicon,
            [loss_weight],
            teacher.model.classes,
            base=base_model,
        )
        if not models:
            return None
        training_inputs[len(reports)] = examples, base_model
        write_model(models[0], f"{folder}/generation-{len(reports)}")
        return evaluate_generation(
            Classifier(models[0], teacher.lexicon), learned_from, validation_set
        )

    teacher_pseudo_labels = evaluate_generation(teacher, "teacher", validation)
    pseudo_labels = train_generation(labels, None, "labels", validation)
    while pseudo_labels is not None:
        examples = materialize(
            labels.unionByName(
                _balance_pseudo_labels(
                    teacher_pseudo_labels.union(pseudo_labels), labels
                )
            ),
            "lessons",
        )
        release(pseudo_labels)
        pseudo_labels = train_generation(
            examples, teacher.model, "labels and guesses", validation
        )
        if reports[-1].merit <= reports[-2].merit + min_gain:
            break

    best = max(reports, key=lambda report: (report.merit, report.generation))
    if best.generation:
        examples, base_model = training_inputs[best.generation]
        train_generation(
            examples.unionByName(validation),
            base_model,
            f"all {best.learned_from}",
            validation.limit(0),
        )
    report_df = spark.createDataFrame(list(map(tuple, reports)), _REPORT_SCHEMA)
    return report_df.withColumn("chosen", F.col("generation") == best.generation)


def _accuracy(labelled: DataFrame, classifier: Classifier) -> tuple[int, float | None]:
    accuracy_sql = "sum(if(predicted = label, row_count, 0)) / sum(row_count)"
    return (
        score_labelled(labelled, classifier)
        .selectExpr("coalesce(sum(row_count), 0)", accuracy_sql)
        .first()
    )


def _guess(
    unlabelled: DataFrame, classifier: Classifier, min_confidence: float
) -> tuple[DataFrame, tuple[int, ...]]:
    """Pseudo-label the trails, leaving ``label`` null where the classifier is not confident.

    Also returns the counts of all trails, trails with a known feature, and pseudo-labelled trails.
    """
    label = F.when(
        F.expr(f"density > 0 AND confidence >= {min_confidence}d"),
        classifier.model.category(),
    )
    pseudo_labels = classifier.score_distinct(unlabelled, TRAIL_COLUMN).select(
        TRAIL_COLUMN, "density", label.alias("label")
    )
    return materialize_with_metric(
        pseudo_labels,
        "guesses",
        "struct(count(*), count_if(density > 0), count(label))",
    )


def _balance_pseudo_labels(pseudo_labels: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop conflicting pseudo-labels and weight the rest to avoid outweighing the labels or skewing class balance."""
    consensus = pseudo_labels.groupBy(TRAIL_COLUMN).agg(
        F.expr("min(label) AS label"), F.expr("max(label) AS rival")
    )
    consensus = consensus.filter("label = rival").drop("rival")
    class_counts = (
        consensus.groupBy("label")
        .agg(F.expr("count(*) AS guessed"))
        .join(labels.groupBy("label").count(), "label")
    )
    return join_lookup(
        consensus,
        class_counts.selectExpr("label", "least(1d, count / guessed) AS weight"),
        ["label"],
    )
