"""A linear model over numeric features and high-cardinality ids, such as seller ids.

There are too many ids for one coefficient each, so each id is mean-encoded as the deviation of its
training rows from the global means. The encodings are a table joined to the input, so only the few
coefficients are held on the driver.

An example may span several rows, like an order with several sellers. Its features are then pooled
by taking the mean and the maximum over those rows.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    exp,
    lit,
    pmod,
    struct,
    when,
)

from cartlens.operators.layout import measure_keys
from cartlens.sources import files
from cartlens.sources.scratch import snapshot
from cartlens.sources.tables import read_table, table_path, write_table

# Smoothing pseudo-count that shrinks the encodings of rare ids towards the global mean.
_PRIOR_ROWS = 3
_RIDGE_PENALTY = 1e-3
# Training examples use out-of-fold encodings. Leave-one-out encoding would leak the label through
# the difference between an example's encoding and the full-data encoding.
_NUM_FOLDS = 5


@dataclass(frozen=True)
class ModelSpec:
    """The columns used to predict `label`: `numbers`, and `ids` mean-encoded on `tracked`.

    Rows with the same `key` form one example. Without a key, each row is an example.
    """

    label: str
    is_binary: bool
    numbers: list[str]
    ids: list[str]
    tracked: list[str]
    key: str | None = None


@dataclass(frozen=True)
class LinearModel:
    """A model fitted to a `ModelSpec`. Null numeric values and unseen ids default to the mean."""

    design: ModelSpec
    means: dict[str, float]
    records: DataFrame
    intercept: float
    coefficients: list[float]

    @classmethod
    def fit(cls, spec: ModelSpec, train_df: DataFrame) -> LinearModel:
        """Fit the model on rows with non-null labels. Scans `train_df` four times."""
        numeric_cols = list(dict.fromkeys([spec.label, *spec.numbers, *spec.tracked]))
        label_varies, *averages = train_df.agg(
            F.min(spec.label) < F.max(spec.label), *map(avg, numeric_cols)
        ).first()
        means = {name: average or 0.0 for name, average in zip(numeric_cols, averages)}
        encodings = _compute_mean_encodings(spec, means, train_df)
        model = cls(
            spec, means, encodings, intercept=means[spec.label], coefficients=[]
        )
        if not label_varies:
            return model

        examples = model._describe(train_df, [spec.label], _assign_fold(spec)).select(
            col(spec.label).alias("label"),
            array_to_vector(col("features")).alias("features"),
        )
        estimator_cls = LogisticRegression if spec.is_binary else LinearRegression
        fitted = estimator_cls(regParam=_RIDGE_PENALTY, tol=1e-4).fit(
            snapshot(examples)
        )
        coefficients = fitted.coefficients.toArray().tolist()
        return replace(model, intercept=fitted.intercept, coefficients=coefficients)

    def _describe(
        self, df: DataFrame, passthrough_cols: list[str], fold: Column
    ) -> DataFrame:
        """Build each example's `features`, using the encodings that exclude its `fold`."""
        features = [_mean_center(name, self.means) for name in self.design.numbers]
        for layout in measure_keys(
            dict.fromkeys(self.design.ids, [df]), with_nulls=True
        ):
            encodings = self.records.filter(col("id_column") == layout.key).select(
                "id", "record"
            )
            df = layout.join(
                df, encodings.toDF(layout.key, f"_{layout.key}_record"), "left"
            )
            encoding = col(f"_{layout.key}_record")[fold]
            features += [
                coalesce(encoding[name], lit(0.0)) for name in self.design.tracked
            ]
        if self.design.key is None:
            return df.select(*passthrough_cols, array(*features).alias("features"))
        pooled = array(
            *[agg_fn(feature) for feature in features for agg_fn in (avg, F.max)]
        )
        return df.groupBy(self.design.key, *passthrough_cols).agg(
            pooled.alias("features")
        )

    def predict(
        self, df: DataFrame, output_col: str, *passthrough_cols: str
    ) -> DataFrame:
        """Return each example's key and prediction, which is a probability for a binary label.

        `passthrough_cols` are copied to the output and must be constant within each example.
        """
        examples = self._describe(df, list(passthrough_cols), lit(_NUM_FOLDS))
        terms = (
            weight * col("features")[i] for i, weight in enumerate(self.coefficients)
        )
        margin = sum(terms, lit(self.intercept))
        is_logistic = self.design.is_binary and self.coefficients
        prediction = 1 / (1 + exp(-margin)) if is_logistic else margin
        return examples.withColumn(output_col, prediction).drop("features")

    def save(self, path: str) -> None:
        """Save the model to a directory, overwriting any existing model."""
        spark = self.records.sparkSession
        metadata_path = f"{path}/model.json"
        # Clear the metadata first so that a partially overwritten model cannot be loaded.
        files.write_note(spark, metadata_path, None)
        write_table(self.records, table_path(path, "records"))
        parameters = {
            "design": asdict(self.design),
            "means": self.means,
            "intercept": self.intercept,
            "coefficients": self.coefficients,
        }
        files.write_note(spark, metadata_path, parameters)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Load a model written by `save`."""
        parameters = files.read_metadata(spark, f"{path}/model.json")
        if parameters is None:
            raise FileNotFoundError(f"No model at {path}")
        spec = ModelSpec(**parameters.pop("design"))
        return cls(
            spec, records=read_table(spark, table_path(path, "records")), **parameters
        )


def _mean_center(name: str, means: dict[str, float]) -> Column:
    return coalesce(col(name) - means[name], lit(0.0))


def _assign_fold(spec: ModelSpec) -> Column:
    hash_cols = [spec.key] if spec.key else [*spec.numbers, *spec.ids, *spec.tracked]
    return pmod(F.hash(*hash_cols), lit(_NUM_FOLDS))


def _compute_mean_encodings(
    spec: ModelSpec, means: dict[str, float], train_df: DataFrame
) -> DataFrame:
    """Compute each id's smoothed mean deviations: one per held-out fold, then one on all data."""
    example_cols = ["fold", spec.key] if spec.key else ["fold"]
    observations = train_df.withColumn("fold", _assign_fold(spec)).unpivot(
        [*example_cols, *spec.tracked], spec.ids, "id_column", "id"
    )
    if spec.key:
        example_means = [avg(name).alias(name) for name in spec.tracked]
        observations = observations.groupBy(*example_cols, "id_column", "id").agg(
            *example_means
        )

    def encode_out_of_fold(fold: int) -> Column:
        is_included = col("fold") != fold
        totals = {
            name: F.sum(when(is_included, _mean_center(name, means)))
            for name in spec.tracked
        }
        smoothed_count = count_if(is_included) + _PRIOR_ROWS
        return struct(
            *[(total / smoothed_count).alias(name) for name, total in totals.items()]
        )

    encodings = array(*map(encode_out_of_fold, range(_NUM_FOLDS + 1))).alias("record")
    return snapshot(
        observations.filter("id IS NOT NULL").groupBy("id_column", "id").agg(encodings)
    )
