"""Customer and demand models: RFM segments, a repeat-purchase classifier and a monthly
demand forecast per product category.

Everything is fitted with Spark: quantile thresholds from one sketch aggregate, the
classifier with ``pyspark.ml`` (distributed L-BFGS), the forecast with closed-form
least squares computed as grouped sums.  Only model parameters -- a dozen numbers, or
one row per category -- ever reach the driver.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import match_key, month_start
from strata.operators.distinct import sums_and_distinct_counts
from strata.plans import DEFAULT_AS_OF
from strata.session import stored

SEGMENT_RULES = [
    ("champions", "r_score >= 4 AND f_score >= 4 AND m_score >= 4"),
    ("loyal", "f_score >= 4"),
    ("new", "r_score >= 4 AND f_score <= 2"),
    ("at_risk", "r_score <= 2 AND f_score >= 3"),
    ("lost", "r_score <= 2 AND f_score <= 2"),
]


def _quintile_score(c: Column, cuts: list, higher_is_better: bool = True) -> Column:
    """1..5 from four ascending cut points."""
    rank = F.lit(1)
    for cut in cuts:
        rank = rank + F.when(c > F.lit(cut), 1).otherwise(0)
    return rank if higher_is_better else F.lit(6) - rank


def customer_segments(sales: DataFrame, customers: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """RFM segments of known customers with dated orders.

    recency_days is the time from the last order to ``as_of``; frequency the distinct
    orders; monetary the summed amount.  Each is scored 1-5 against approximate
    quintile cut points of all customers, and rules on the scores name the segment."""
    rfm = (
        sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())
        .groupBy("sls_cust_id")
        .agg(
            F.max("sls_order_dt").alias("last_order_date"),
            F.count_distinct("sls_ord_num").alias("frequency"),
            F.coalesce(F.sum(F.col("sls_sales").cast("long")), F.lit(0)).alias("monetary"),
        )
        .join(customers.select(F.col("cst_id").alias("sls_cust_id"), "cst_key"), "sls_cust_id")
        .withColumn("recency_days", F.datediff(F.lit(as_of), F.col("last_order_date")))
    )
    probs = [0.2, 0.4, 0.6, 0.8]
    cuts = rfm.agg(
        F.percentile_approx("recency_days", probs, 1000).alias("r"),
        F.percentile_approx("frequency", probs, 1000).alias("f"),
        F.percentile_approx("monetary", probs, 1000).alias("m"),
    ).first()
    if cuts is None or cuts["r"] is None:
        cuts = {"r": [0] * 4, "f": [0] * 4, "m": [0] * 4}
    scored = rfm.select(
        F.col("sls_cust_id").alias("cst_id"),
        "cst_key",
        "recency_days",
        "frequency",
        "monetary",
        _quintile_score(F.col("recency_days"), cuts["r"], higher_is_better=False).alias("r_score"),
        _quintile_score(F.col("frequency"), cuts["f"]).alias("f_score"),
        _quintile_score(F.col("monetary"), cuts["m"]).alias("m_score"),
    )
    segment = None
    for name, rule in SEGMENT_RULES:
        segment = F.when(F.expr(rule), name) if segment is None else segment.when(F.expr(rule), name)
    return scored.withColumn("segment", segment.otherwise("regular"))


def repeat_purchase_features(sales: DataFrame, customers: DataFrame, cutoff: date, horizon_days: int = 180) -> DataFrame:
    """One row per customer with orders before ``cutoff``: behaviour before the cutoff,
    demographics, and ``label`` = 1 when the customer ordered in the following
    ``horizon_days``."""
    dated = sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())
    before = dated.where(F.col("sls_order_dt") < F.lit(cutoff))
    after = dated.where(
        (F.col("sls_order_dt") >= F.lit(cutoff)) & (F.col("sls_order_dt") < F.lit(cutoff + timedelta(days=horizon_days)))
    )
    behaviour = sums_and_distinct_counts(
        before,
        "sls_cust_id",
        {"orders": "sls_ord_num", "products": match_key("sls_prd_key")},
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.col("sls_sales").cast("double")), F.lit(0.0)).alias("revenue"),
        F.datediff(F.lit(cutoff), F.max("sls_order_dt")).alias("recency_days"),
        F.datediff(F.lit(cutoff), F.min("sls_order_dt")).alias("tenure_days"),
    )
    label = after.select(F.col("sls_cust_id")).distinct().withColumn("label", F.lit(1.0))
    demo = customers.select(
        F.col("customer_id").alias("sls_cust_id"),
        F.coalesce(F.col("gender"), F.lit("n/a")).alias("gender"),
        F.coalesce(F.col("marital_status"), F.lit("n/a")).alias("marital_status"),
        F.coalesce(F.col("country"), F.lit("n/a")).alias("country"),
        F.coalesce(F.datediff(F.lit(cutoff), F.col("birth_date")) / 365.25, F.lit(-1.0)).alias("age_years"),
    )
    # A customer with several rows gets the first in a total order, the same in every run.
    demo = demo.groupBy("sls_cust_id").agg(F.min(F.struct(*demo.columns[1:])).alias("d")).select("sls_cust_id", "d.*")
    return (
        behaviour.join(demo, "sls_cust_id", "left")
        .join(label, "sls_cust_id", "left")
        .select(
            F.col("sls_cust_id").alias("customer_id"),
            "orders", "lines", "revenue", "products", "recency_days", "tenure_days",
            F.coalesce("gender", F.lit("n/a")).alias("gender"),
            F.coalesce("marital_status", F.lit("n/a")).alias("marital_status"),
            F.coalesce("country", F.lit("n/a")).alias("country"),
            F.coalesce("age_years", F.lit(-1.0)).alias("age_years"),
            F.coalesce("label", F.lit(0.0)).alias("label"),
            (F.pmod(F.xxhash64("sls_cust_id"), F.lit(5)) == 0).alias("held_out"),
        )
    )


def repeat_purchase_model(
    sales: DataFrame, customers: DataFrame, as_of: date = DEFAULT_AS_OF, horizon_days: int = 180
) -> DataFrame:
    """Score each customer's chance to order again within ``horizon_days``.

    The model is trained on behaviour up to ``as_of - horizon_days`` (labels are the
    orders in the horizon after it) on 80% of customers; the other 20% (by a hash of
    the id) are held out and their AUC is reported in ``holdout_auc``.  Every customer
    is then scored from behaviour up to ``as_of``.

    Fitting reads the training rows many times, so they are stored once in the shared folder."""
    cutoff = as_of - timedelta(days=horizon_days)
    train_rows = stored(repeat_purchase_features(sales, customers, cutoff, horizon_days), "repeat-purchases")
    numeric = ["orders", "lines", "revenue", "products", "recency_days", "tenure_days", "age_years"]
    cats = ["gender", "marital_status", "country"]
    stages = [StringIndexer(inputCol=c, outputCol=c + "_ix", handleInvalid="keep") for c in cats]
    stages.append(OneHotEncoder(inputCols=[c + "_ix" for c in cats], outputCols=[c + "_oh" for c in cats]))
    stages.append(VectorAssembler(inputCols=numeric + [c + "_oh" for c in cats], outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01))
    model = Pipeline(stages=stages).fit(train_rows.where(~F.col("held_out")))
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    holdout = model.transform(train_rows.where(F.col("held_out")))
    auc = float(evaluator.evaluate(holdout)) if not holdout.isEmpty() else None

    score_rows = repeat_purchase_features(sales, customers, as_of, horizon_days)
    scored = model.transform(score_rows)
    return scored.select(
        "customer_id",
        "orders",
        "revenue",
        "recency_days",
        vector_to_array("probability")[1].alias("repeat_probability"),
        F.lit(auc).cast("double").alias("holdout_auc"),
    )


def monthly_demand(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units and revenue per category and month; sales without a product or category
    fall in category NULL."""
    prod = products.groupBy(match_key("product_number").alias("_pn")).agg(F.min("category").alias("category"))
    lines = sales.where(F.col("sls_order_dt").isNotNull()).select(
        match_key("sls_prd_key").alias("_pn"), "sls_order_dt", "sls_quantity", "sls_sales"
    )
    return lines.join(prod, "_pn", "left").groupBy("category", month_start("sls_order_dt").alias("month")).agg(
        F.coalesce(F.sum(F.col("sls_quantity").cast("double")), F.lit(0.0)).alias("units"),
        F.coalesce(F.sum(F.col("sls_sales").cast("double")), F.lit(0.0)).alias("revenue"),
    )


def _join_nullable(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join in which a NULL key matches NULL."""
    named = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [left[k].eqNullSafe(named[f"_{k}"]) for k in keys]
    return left.join(named, same, how).drop(*(f"_{k}" for k in keys))


def monthly_demand_forecast(sales: DataFrame, products: DataFrame, horizon: int = 6, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Forecast units and revenue per category for the ``horizon`` months after the
    last month with sales.

    Sales dated after ``as_of`` are typing errors and move nothing.  Sales without a
    category are forecast as category NULL.  Per category: a least-squares linear trend
    from its first month on (closed form from grouped sums; months without sales count as
    zero), times a calendar-month seasonal factor (mean ratio of actual to trend in that
    calendar month, 1 when unseen)."""
    demand = monthly_demand(sales.where(F.col("sls_order_dt") <= F.lit(as_of)), products)
    last_month = demand.agg(F.max("month")).first()[0]
    if last_month is None:
        return sales.sparkSession.createDataFrame(
            [], "category string, month date, units_forecast double, revenue_forecast double"
        )
    # A month without sales is one with a demand of zero, not an unknown one.
    months = F.sequence(F.min("month"), F.lit(last_month), F.expr("interval 1 month"))
    spans = demand.groupBy("category").agg(months.alias("months")).select("category", F.explode("months").alias("month"))
    filled = _join_nullable(spans, demand, ["category", "month"], "left").fillna(0.0, ["units", "revenue"])
    recent = filled.withColumn("t", F.months_between("month", F.lit(last_month)).cast("int"))
    fits = []
    for measure in ("units", "revenue"):
        y = F.col(measure)
        agg = recent.groupBy("category").agg(
            F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum(y).alias("sy"),
            F.sum(F.col("t") * y).alias("sty"), F.sum(F.col("t") * F.col("t")).alias("stt"),
        )
        denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
        slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(0.0)
        fit = agg.select("category", slope.alias(f"{measure}_slope"),
                         ((F.col("sy") - slope * F.col("st")) / F.col("n")).alias(f"{measure}_intercept"))
        fits.append(fit)
    params = _join_nullable(fits[0], fits[1], ["category"], "inner")
    with_trend = _join_nullable(recent, params, ["category"], "inner").select(
        "category",
        F.month("month").alias("moy"),
        (F.col("units") / F.nullif(F.col("units_intercept") + F.col("units_slope") * F.col("t"), F.lit(0.0))).alias("u_ratio"),
        (F.col("revenue") / F.nullif(F.col("revenue_intercept") + F.col("revenue_slope") * F.col("t"), F.lit(0.0))).alias("r_ratio"),
    )
    seasonal = with_trend.groupBy("category", "moy").agg(F.avg("u_ratio").alias("u_season"), F.avg("r_ratio").alias("r_season"))
    future = params.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("t")).withColumn(
        "month", F.add_months(F.lit(last_month), F.col("t"))
    ).withColumn("moy", F.month("month"))
    out = _join_nullable(future, seasonal, ["category", "moy"], "left")
    units = (F.col("units_intercept") + F.col("units_slope") * F.col("t")) * F.coalesce("u_season", F.lit(1.0))
    revenue = (F.col("revenue_intercept") + F.col("revenue_slope") * F.col("t")) * F.coalesce("r_season", F.lit(1.0))
    return out.select(
        "category", "month",
        F.greatest(units, F.lit(0.0)).alias("units_forecast"),
        F.greatest(revenue, F.lit(0.0)).alias("revenue_forecast"),
    )
