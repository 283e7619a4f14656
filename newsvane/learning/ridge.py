"""Ridge regression on bag-of-words features."""

import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsvane.operators.skew import lookup_join
from newsvane.session import materialize

WEIGHTS_SCHEMA = "term string, examples bigint, weight double"

# MLlib broadcasts the vocabulary and weights; larger vocabularies use the join-based solver instead.
MAX_SHARED_TERMS = 2_000_000

_MAX_ITERATIONS = 10_000
_WEIGHT_TOLERANCE = 1e-3


def fit_ridge(
    examples: DataFrame,
    penalty: float,
    min_examples: int = 1,
    max_shared_terms: int = MAX_SHARED_TERMS,
) -> DataFrame:
    """Fit a ``weight`` for each ``term`` that occurs in at least ``min_examples`` of the ``examples``.

    Each example has a list of ``terms`` and a ``label``; its prediction is the sum of its term weights.
    The objective is the sum of squared errors plus ``penalty`` times the squared L2 norm of the weights.
    Both solvers run to convergence, so ``max_shared_terms`` affects only the execution plan.
    """
    examples = materialize(examples)
    vocabulary = materialize(
        examples.select(F.explode(F.array_distinct("terms")).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("examples"))
        .where(F.col("examples") >= min_examples)
    )
    vocab_size = vocabulary.count()
    if vocab_size == 0:
        return vocabulary.withColumn("weight", F.lit(0.0))
    if vocab_size > max_shared_terms:
        return _fit_with_conjugate_gradient(examples, vocabulary, penalty)
    return vocabulary.join(
        _fit_with_mllib(examples, vocabulary, vocab_size, penalty), "term"
    )


def _fit_with_mllib(
    examples: DataFrame, vocabulary: DataFrame, size: int, penalty: float
) -> DataFrame:
    """Fit with MLlib, encoding the L2 penalty as one single-term pseudo-example with label 0 per term.

    MLlib scales its own penalty by the standard deviation of the labels and ignores terms with a
    constant count across examples. The pseudo-examples, plus an empty one, avoid both problems.
    """
    single_terms = vocabulary.select(F.array("term").alias("terms"))
    empty_example = examples.sparkSession.range(1, numPartitions=1).select(
        F.array().alias("terms")
    )
    pseudo_examples = single_terms.union(empty_example).withColumns(
        {"label": F.lit(0.0), "importance": F.lit(penalty)}
    )
    training_data = examples.withColumn("importance", F.lit(1.0)).unionByName(
        pseudo_examples
    )
    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=size
    ).fit(single_terms)
    model = LinearRegression(
        weightCol="importance",
        fitIntercept=False,
        solver="l-bfgs",
        maxIter=_MAX_ITERATIONS,
        tol=1e-9,
    ).fit(
        materialize(vectorizer.transform(training_data).drop("terms").hint("rebalance"))
    )
    weights = pa.table(
        {"term": list(vectorizer.vocabulary), "weight": model.coefficients.toArray()}
    )
    return examples.sparkSession.createDataFrame(weights)


def _fit_with_conjugate_gradient(
    examples: DataFrame, vocabulary: DataFrame, penalty: float
) -> DataFrame:
    """Fit with the preconditioned conjugate gradient method, storing each vector as a DataFrame column.

    The error in each weight is bounded by the residual norm divided by the penalty.
    """
    indexed_examples = examples.withColumn("example", F.monotonically_increasing_id())
    occurrences = materialize(
        indexed_examples.select("example", "label", F.explode("terms").alias("term"))
    )
    preconditioned_residual = F.col("residual") / (F.col("examples") + penalty)
    state = (
        occurrences.groupBy("term")
        .agg(F.sum("label").alias("residual"))
        .join(vocabulary, "term")
        .withColumns({"weight": F.lit(0.0), "direction": F.lit(0.0)})
    )
    previous_rho = 1.0
    for _ in range(_MAX_ITERATIONS):
        rho, residual_norm = state.agg(
            F.sum(F.col("residual") * preconditioned_residual),
            F.sqrt(F.sum(F.col("residual") ** 2)),
        ).first()
        if residual_norm <= _WEIGHT_TOLERANCE * penalty:
            return state.select("term", "examples", "weight")
        direction = preconditioned_residual + F.col("direction") * (rho / previous_rho)
        state = _with_matrix_vector_product(
            state.withColumn("direction", direction), occurrences, penalty
        )
        step_size = (
            rho / state.agg(F.sum(F.col("direction") * F.col("image"))).first()[0]
        )
        updates = {
            "weight": F.col("weight") + step_size * F.col("direction"),
            "residual": F.col("residual") - step_size * F.col("image"),
        }
        state = state.withColumns(updates).drop("image")
        previous_rho = rho
    raise ArithmeticError(
        f"Ridge regression did not converge in {_MAX_ITERATIONS} steps."
    )


def _with_matrix_vector_product(
    state: DataFrame, occurrences: DataFrame, penalty: float
) -> DataFrame:
    """Add ``image``, the product of the normal-equations matrix and ``direction``."""
    predictions = (
        lookup_join(occurrences, state, ["term"], size="examples")
        .groupBy("example")
        .agg(
            F.sum("direction").alias("predicted"), F.collect_list("term").alias("terms")
        )
    )
    gram_product = (
        predictions.select("predicted", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.sum("predicted").alias("pull"))
    )
    product = F.col("pull") + penalty * F.col("direction")
    return materialize(
        state.join(gram_product, "term").withColumn("image", product).drop("pull")
    )
