"""Models over active and flagged claims: chain price effects and revert risk scores."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import QuantileDiscretizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxrecon.session import stored

log = logging.getLogger(__name__)


# A table of at most so many rows, each a name and a few numbers, is sent to every executor.
BROADCAST_ROWS = 100_000


def _lookup(df: DataFrame, rows: int | None = None) -> DataFrame:
    """``df`` marked for broadcasting if its (counted) ``rows`` are few; otherwise joins shuffle it."""
    return F.broadcast(df) if (df.count() if rows is None else rows) <= BROADCAST_ROWS else df


# Chain price effects.

def chain_price_effects(active: DataFrame, tol: float = 1e-12, max_steps: int = 1000) -> DataFrame:
    """Each chain's price level net of drug mix: log(unit_price) = a[ndc] + b[chain], sum of b = 0.

    The least-squares fit needs only per-(ndc, chain) row counts and sums of log unit price, so the claims
    are reduced once to those cells. The drug effects are eliminated, leaving the chain system M b = r, with
    (M v)_j = n_j v_j - sum_i n_ij (sum_l n_il v_l) / n_i. It is solved by conjugate gradients. The vectors are
    columns of a table with one row per chain, stored after each step; only their products reach the driver.
    Starting from zero, the iterates stay orthogonal to the constant vector (M's null space), so the chain
    effects sum to zero, unique when drugs and chains form one connected graph. A fit that does not
    reach ``tol`` within ``max_steps`` is an error.
    """
    rows = active.where(F.col("chain").isNotNull() & (F.col("unit_price") > 0)).select("ndc", "chain", F.log("unit_price").alias("y"))
    # Stored by drug, so that sums per drug need no further shuffle.
    cells = stored(rows.groupBy("ndc", "chain").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("s")).repartition("ndc"))
    by_drug = Window.partitionBy("ndc")

    def explained(cells: DataFrame, value: Column) -> DataFrame:
        """Per chain, the part of the drugs' sums of ``value`` that falls to its claims."""
        part = F.col("n") * F.sum(value).over(by_drug) / F.sum("n").over(by_drug)
        return cells.select("chain", part.alias("part")).groupBy("chain").agg(F.sum("part").alias("part"))

    def total(df: DataFrame, value: str) -> float:
        return df.agg(F.sum(F.expr(value))).first()[0] or 0.0

    totals = cells.groupBy("chain").agg(F.sum("n").alias("claims"), F.sum("s").alias("s"))
    fit = totals.join(explained(cells, F.col("s")), "chain").selectExpr("chain", "claims", "0D AS x", "s - part AS r", "s - part AS p")
    fit = stored(fit)
    chains, rest = fit.count(), total(fit, "r * r")
    goal = tol * tol * rest
    for _ in range(max_steps):
        if rest <= goal:
            break
        applied = explained(cells.join(_lookup(fit.select("chain", "p"), chains), "chain"), F.col("n") * F.col("p"))
        fit = stored(fit.join(applied, "chain").selectExpr("chain", "claims", "x", "r", "p", "claims * p - part AS mp"))
        step = rest / total(fit, "p * mp")
        fit = fit.selectExpr("chain", "claims", f"x + {step!r}D * p AS x", f"r - {step!r}D * mp AS r", "p")
        before, rest = rest, total(fit, "r * r")
        fit = fit.withColumn("p", F.col("r") + F.lit(rest / before) * F.col("p"))
    else:
        raise RuntimeError(f"chain price effects did not converge in {max_steps} steps")
    effect = F.col("x") - F.lit(total(fit, "x") / max(chains, 1))
    return fit.select("chain", effect.alias("effect"), F.exp(effect).alias("factor"), "claims")


# Revert risk scores.

@dataclass
class RiskModel:
    """Scores for the holdout claims and the holdout area under the ROC curve."""

    scores: DataFrame
    holdout_auc: float


def _rate_encoding(train: DataFrame, key: str, prior: float, weight: float = 20.0) -> DataFrame:
    """Smoothed revert rate per value of ``key`` over training rows."""
    return train.groupBy(key).agg(
        ((F.sum(F.col("label")) + F.lit(prior * weight)) / (F.count(F.lit(1)) + F.lit(weight))).alias(f"{key}_rate")
    )


# With more training claims than this, equal ones are combined before boosting.
MOST_SINGLE_CLAIMS = 1_000_000
# The trees tell so many ranges of a feature's values apart.
RANGES = 32


def in_ranges(claims: DataFrame, values: list[str]) -> DataFrame:
    """``claims`` with ``values`` replaced by the numbers of their ranges, which hold about equally many training claims."""
    numbers = [f"_{value}_range" for value in values]
    given = claims.withColumns({value: F.coalesce(F.col(value).cast("double"), F.lit(float("nan"))) for value in values})
    ranges = QuantileDiscretizer(numBuckets=RANGES, inputCols=values, outputCols=numbers, handleInvalid="keep")
    numbered = ranges.fit(given.filter(F.col("is_train"))).transform(given)
    return numbered.drop(*values).withColumnsRenamed(dict(zip(numbers, values)))


def combined_claims(claims: DataFrame, features: list[str]) -> DataFrame:
    """One row per distinct ``features`` and label, with the number of its ``claims``."""
    return claims.groupBy(*features, "label").agg(F.count(F.lit(1)).cast("double").alias("claims"))


def revert_risk_scores(flagged_with_time: DataFrame, cutoff: str = "2024-11-01 00:00:00", seed: int = 7) -> RiskModel:
    """Train a revert classifier on claims delivered before ``cutoff`` and score the rest.

    Features use only the claim: smoothed training revert rates of its chain and fill hour
    (target encodings, joined as dimension-sized tables), the quantity, and log unit price and
    quantity relative to the drug's training medians. Per-pharmacy and per-drug rates are left
    out: most of those groups are small, and in-sample rates of small groups overfit. The classifier is Spark
    ML gradient-boosted trees, trained distributed. Of many claims, quantities and ratios are put into ranges and equal training
    claims combined into one row with a weight, so that the boosting's many passes read far fewer rows. One score per distinct
    (claim_id, npi, chain) of the holdout (the highest, when a claim repeats with different values).
    """
    before = F.col("file_time") < F.lit(cutoff).cast("timestamp_ntz")
    base = flagged_with_time.select(
        "claim_id",
        "npi",
        "ndc",
        F.coalesce(F.col("chain"), F.lit("")).alias("chain_key"),
        "chain",
        "quantity",
        "unit_price",
        F.substring("timestamp", 12, 2).cast("int").alias("hour"),
        F.col("is_reverted").cast("double").alias("label"),
        before.alias("is_train"),
    )
    base = stored(base)
    train = base.filter(F.col("is_train"))
    prior = train.agg(F.avg("label")).collect()[0][0] or 0.0
    medians = stored(
        train.groupBy("ndc").agg(
            F.percentile_approx("unit_price", 0.5, 1000).alias("median_price"),
            F.percentile_approx("quantity", 0.5, 1000).alias("median_quantity"),
        )
    )
    rates = {key: stored(_rate_encoding(train, key, prior)) for key in ("chain_key", "hour")}
    featured = (
        base.join(_lookup(rates["chain_key"]), "chain_key", "left")
        .join(_lookup(rates["hour"]), "hour", "left")
        .join(_lookup(medians), "ndc", "left")
        .select(
            "*",
            F.log((F.col("unit_price") + 1e-6) / (F.coalesce(F.col("median_price"), F.col("unit_price")) + 1e-6)).alias("price_ratio"),
            F.log((F.col("quantity") + 1e-6) / (F.coalesce(F.col("median_quantity"), F.col("quantity")) + 1e-6)).alias("quantity_ratio"),
        )
        .fillna({"chain_key_rate": prior, "hour_rate": prior})
    )
    features = ["chain_key_rate", "hour_rate", "quantity", "price_ratio", "quantity_ratio", "hour"]
    if train.count() > MOST_SINGLE_CLAIMS:
        featured = in_ranges(featured, ["quantity", "price_ratio", "quantity_ratio"])
        training = combined_claims(featured.filter(F.col("is_train")), features)
    else:
        training = featured.filter(F.col("is_train")).withColumn("claims", F.lit(1.0))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep"),
            GBTClassifier(featuresCol="features", labelCol="label", weightCol="claims", maxIter=80, maxDepth=3, stepSize=0.1, seed=seed),
        ]
    )
    model = pipeline.fit(training)
    scored = model.transform(featured.filter(~F.col("is_train"))).withColumn("score", vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC").evaluate(scored)
    log.info("revert risk model: holdout AUC %.4f", auc)
    scores = scored.groupBy("claim_id", "npi", "chain").agg(F.max("score").alias("score"))
    return RiskModel(scores=scores, holdout_auc=auc)
