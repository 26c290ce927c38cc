"""Linear classifiers stored as model-table rows, and scoring with them.

A model table has one row per class: ``model_name, class_index, label, feature_names,
weights, intercept``. A model is small (classes x features numbers), so loading it
brings its rows to the driver once, checks the shape, and scoring then inlines the
numbers as literals: the margin of every class is plain column arithmetic that runs
inside whole-stage code generation, with no join, shuffle or Python worker.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MODEL_COLUMNS = ["class_index", "label", "feature_names", "weights", "intercept"]


class ModelError(ValueError):
    """A stored model is missing or has an invalid shape."""


@dataclass(frozen=True)
class LinearModel:
    """A K-class linear model: ``margin_k = weights[k] . x + intercepts[k]``."""

    name: str
    labels: tuple[str, ...]
    feature_names: tuple[str, ...]
    weights: tuple[tuple[float, ...], ...]
    intercepts: tuple[float, ...]

    @property
    def n_classes(self) -> int:
        return len(self.labels)

    def label_of(self, class_index: int) -> str:
        return self.labels[class_index]

    def index_of(self, label: str) -> int:
        return self.labels.index(label)


def model_rows(model_table: DataFrame, name: str) -> DataFrame:
    """The rows of model ``name``, ordered by class index, in the model-table layout."""
    return model_table.where(F.col("model_name") == F.lit(name)).select(*MODEL_COLUMNS)


def load_linear_model(model_table: DataFrame, name: str) -> LinearModel:
    """Load and validate model ``name``.

    The load fails with a :class:`ModelError` naming the model unless class indices run
    0..K-1 without gaps or repeats (K >= 2), all rows share one feature list, every
    weight vector has its length and every number is finite.
    """
    stored = model_rows(model_table, name)
    # Rows reach the driver only after one aggregate shows that they number the classes.
    n, known, last = stored.agg(F.count("*"), F.count_distinct("class_index"), F.max("class_index")).first()
    if not n:
        raise ModelError(f"model {name!r} is not in the model table")
    if known != n or last != n - 1:
        raise ModelError(f"model {name!r}: class_index must run 0..K-1 once each, got {known} values in {n} rows")
    rows = sorted(stored.collect(), key=lambda r: (r["class_index"] is None, r["class_index"]))
    indices = [r["class_index"] for r in rows]
    if indices != list(range(len(rows))):
        raise ModelError(f"model {name!r}: class_index must run 0..K-1 once each, got {indices}")
    if len(rows) < 2:
        raise ModelError(f"model {name!r}: needs at least two classes")
    features = rows[0]["feature_names"]
    if not features or any(f is None for f in features):
        raise ModelError(f"model {name!r}: feature_names must be a non-empty list of names")
    for r in rows:
        if list(r["feature_names"] or []) != list(features):
            raise ModelError(f"model {name!r}: class {r['class_index']} has other feature_names")
        weights = r["weights"]
        if weights is None or len(weights) != len(features):
            raise ModelError(f"model {name!r}: class {r['class_index']} weights do not match feature_names")
        numbers = list(weights) + [r["intercept"]]
        if any(v is None or not math.isfinite(v) for v in numbers):
            raise ModelError(f"model {name!r}: class {r['class_index']} has a missing or non-finite number")
        if r["label"] is None:
            raise ModelError(f"model {name!r}: class {r['class_index']} has no label")
    return LinearModel(
        name=name,
        labels=tuple(r["label"] for r in rows),
        feature_names=tuple(features),
        weights=tuple(tuple(float(w) for w in r["weights"]) for r in rows),
        intercepts=tuple(float(r["intercept"]) for r in rows),
    )


def is_finite(c: Column) -> Column:
    """True when ``c`` is non-null and neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def all_finite(cols: list[Column]) -> Column:
    """True when every column is present and finite, as a single comparison.

    ``x * 0.0`` is 0.0 for a finite x, NaN for NaN or an infinity and null for null, so
    the sum of those products equals 0.0 exactly when all values are finite. One
    predicate keeps Catalyst's constraint propagation cheap (a chain of per-column
    conjuncts is multiplied across every aliased column of a plan), and unlike a
    higher-order function it compiles into whole-stage generated code.
    """
    zeros = reduce(lambda a, b: a + b, [c.cast("double") * F.lit(0.0) for c in cols])
    return F.coalesce(zeros == F.lit(0.0), F.lit(False))


def features_valid(model: LinearModel, features: dict[str, Column] | None = None) -> Column:
    """True when every model feature is present and finite."""
    return all_finite(_feature_columns(model, features))


def _feature_columns(model: LinearModel, features: dict[str, Column] | None) -> list[Column]:
    features = features or {}
    return [features.get(n, F.col(n)).cast("double") for n in model.feature_names]


def margin_expressions(model: LinearModel, features: dict[str, Column] | None = None) -> list[Column]:
    """One margin column per class: ``sum_j w_kj * x_j + b_k``.

    ``features`` maps a feature name to the column holding it; by default the column
    of the same name is used.
    """
    xs = _feature_columns(model, features)
    out = []
    for w, b in zip(model.weights, model.intercepts):
        terms = [x * F.lit(wj) for x, wj in zip(xs, w)]
        out.append(reduce(lambda a, t: a + t, terms, F.lit(b)))
    return out


def margins_array(model: LinearModel, features: dict[str, Column] | None = None) -> Column:
    """Array of class margins by class index, null when a feature is missing or not finite."""
    return F.when(features_valid(model, features), F.array(*margin_expressions(model, features)))


def predicted_label(model: LinearModel, margins: Column) -> Column:
    """Label of the largest margin; ties go to the lowest class index (first position)."""
    position = F.array_position(margins, F.array_max(margins))
    labels = F.array(*[F.lit(lbl) for lbl in model.labels])
    return F.when(margins.isNotNull(), F.element_at(labels, position.cast("int")))


def classify(df: DataFrame, model: LinearModel, features: dict[str, Column] | None = None,
             margins_col: str = "margins", label_col: str = "predicted") -> DataFrame:
    """Add the margins array and the predicted label to every row of ``df``."""
    scored = df.withColumn(margins_col, margins_array(model, features))
    return scored.withColumn(label_col, predicted_label(model, F.col(margins_col)))


def class_margin(model: LinearModel, label: str, margins: Column) -> Column:
    """The margin of class ``label`` taken out of a margins array."""
    return F.element_at(margins, model.index_of(label) + 1)


MODEL_TABLE_DDL = ("coef_id BIGINT, model_name STRING, class_index INT, label STRING, "
                   "feature_names ARRAY<STRING>, weights ARRAY<DOUBLE>, intercept DOUBLE")


def model_table_rows(spark, model: LinearModel, first_coef_id: int = 1) -> DataFrame:
    """A fitted model in the model-table layout, one row per class."""
    rows = [(first_coef_id + k, model.name, k, model.labels[k], list(model.feature_names),
             list(model.weights[k]), float(model.intercepts[k])) for k in range(model.n_classes)]
    return spark.createDataFrame(rows, MODEL_TABLE_DDL)


def append_model(spark, table_path: str, model: LinearModel) -> DataFrame:
    """Append a model's rows to the model table at ``table_path`` (created when absent),
    with coef_id values after the largest stored one; returns the model's stored rows.

    Stored models never change: where the name is taken, the model is stored as
    ``<name>-2``, ``<name>-3`` and so on."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path)
    exists = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    first = 1
    if exists:
        version = F.when(F.col("model_name") == model.name, 1).when(
            F.col("model_name").rlike(rf"^\Q{model.name}\E-[0-9]+$"),
            F.regexp_extract("model_name", r"-([0-9]+)$", 1).cast("int"))
        top, last = spark.read.parquet(table_path).agg(F.max("coef_id"), F.max(version)).first()
        first = 1 if top is None else int(top) + 1
        model = replace(model, name=f"{model.name}-{last + 1}") if last else model
    model_table_rows(spark, model, first).write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path).where(F.col("model_name") == F.lit(model.name))


def copy_model_table(spark, source_path: str, out_dir: str) -> str:
    """Copy the model table at ``source_path`` to ``<out_dir>/model_coefficients`` so new
    models can be appended without touching the source; returns the copy's path."""
    target = f"{out_dir}/model_coefficients"
    spark.read.parquet(source_path).write.parquet(target)
    return target
