"""A classifier that scores the risk that an order line is delivered late.

The label is the line's late-delivery flag. Features are what is known when
the order is placed -- shipping mode and its scheduled days, market,
region, customer segment, payment type, quantity, amounts, the order's
calendar position and its dispatch plan (carrier, warehouse, distance, days
until the promised delivery). Outcome columns (real shipping days, delivery status,
order status, shipping date) are left out: they determine the label.

Lines are split into training and held-out sets by a hash of the order id,
so all lines of one order fall on the same side. Training and scoring are
distributed Spark ML stages (indexing, one-hot encoding, logistic
regression); every line of the extract is scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.functions.dates import parse_order_timestamp
from orderstar.functions.money import finite_or_null
from orderstar.sources.extract import read_extract, read_source
from orderstar.sources.tables import TableStore

CATEGORICAL = ["shipping_mode", "market", "order_region", "customer_segment", "type", "carrier", "warehouse"]
NUMERIC = [
    "days_for_shipment_scheduled", "order_item_quantity", "sales", "order_item_discount_rate",
    "product_price", "order_month", "order_weekday", "order_hour",
    "distance_km", "promised_days",
]
# Share of orders held out for evaluation, in twentieths.
HELD_OUT_TWENTIETHS = 4


def dispatch_plans(dispatch: DataFrame) -> DataFrame:
    """One plan per order, with carriers and warehouses spelled alike."""
    return dispatch.where("order_id is not null").select(
        "order_id", *[F.lower(F.trim(c)).alias(c) for c in ("carrier", "warehouse")], "distance_km", "promised_date",
    ).dropDuplicates(["order_id"])


def model_input(extract: DataFrame, dispatch: DataFrame) -> DataFrame:
    """Lines with the label, the split and plain-valued features (no NULL or NaN).

    Orders without a dispatch plan take part with unknown carrier and warehouse.
    """
    lines = extract.join(dispatch_plans(dispatch), "order_id", "left")
    ts = parse_order_timestamp("order_date")
    held_out = F.pmod(F.xxhash64(F.coalesce(F.col("order_id"), F.col("order_item_id"))), F.lit(20)) < HELD_OUT_TWENTIETHS
    cols = [
        "order_item_id",
        F.col("late_delivery_risk").cast("double").alias("label"),
        F.when(held_out, F.lit("test")).otherwise(F.lit("train")).alias("split"),
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CATEGORICAL],
        F.coalesce(F.col("days_for_shipment_scheduled").cast("double"), F.lit(0.0)).alias("days_for_shipment_scheduled"),
        F.coalesce(F.col("order_item_quantity").cast("double"), F.lit(0.0)).alias("order_item_quantity"),
        F.coalesce(finite_or_null("sales"), F.lit(0.0)).alias("sales"),
        F.coalesce(finite_or_null("order_item_discount_rate"), F.lit(0.0)).alias("order_item_discount_rate"),
        F.coalesce(finite_or_null("product_price"), F.lit(0.0)).alias("product_price"),
        F.coalesce(F.month(ts).cast("double"), F.lit(0.0)).alias("order_month"),
        F.coalesce(F.dayofweek(ts).cast("double"), F.lit(0.0)).alias("order_weekday"),
        F.coalesce(F.hour(ts).cast("double"), F.lit(0.0)).alias("order_hour"),
        F.coalesce(finite_or_null("distance_km"), F.lit(0.0)).alias("distance_km"),
        F.coalesce(F.date_diff("promised_date", F.to_date(ts)).cast("double"), F.lit(0.0)).alias("promised_days"),
    ]
    return lines.select(*cols)


def late_delivery_pipeline(max_iter: int = 50, reg: float = 0.05) -> Pipeline:
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg,
                            standardization=True)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def train_late_delivery_model(data: DataFrame) -> PipelineModel:
    return late_delivery_pipeline().fit(data.where((F.col("split") == "train") & F.col("label").isNotNull()))


def score_lines(model: PipelineModel, data: DataFrame) -> DataFrame:
    """order_item_id, split, late_delivery_risk, late_risk_score, predicted_late for every line."""
    scored = model.transform(data)
    return scored.select(
        "order_item_id",
        "split",
        F.col("label").cast("int").alias("late_delivery_risk"),
        vector_to_array("probability")[1].alias("late_risk_score"),
        F.col("prediction").cast("int").alias("predicted_late"),
    )


def run_late_delivery_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores the features as late_delivery_lines, trains on the training orders and scores every line.

    Training passes over the lines several times. Stored, they meet their dispatch plans only once.
    """
    data = model_input(read_extract(spark, source_dir), read_source(spark, source_dir, "order_dispatch"))
    data = TableStore(spark).replace("late_delivery_lines", data)
    model = train_late_delivery_model(data)
    return score_lines(model, data)
