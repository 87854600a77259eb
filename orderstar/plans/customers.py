"""Reports on customers: who is recorded twice, when they come back, and which markets share them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.functions.dates import order_calendar_date
from orderstar.operators.components import connected_components
from orderstar.session import ensure_checkpoint_dir
from orderstar.sources.extract import read_extract
from orderstar.sources.tables import TableStore

#: Where texts of length 100 are cut into three parts. The last part is the longest, as many streets end alike.
CUTS = (0, 30, 57, 100)
#: Sketches keep up to 2 to this power customers, so estimates are off by less than 1% of both markets' customers, mostly.
SKETCH_POWER = 14


def customer_texts(extract: DataFrame) -> DataFrame:
    """(customer_id, text): the distinct names and addresses of each customer, without differences in case and blanks."""
    text = F.concat_ws(" ", "customer_fname", "customer_lname", "customer_street")
    known = extract.where("customer_id IS NOT NULL AND customer_fname IS NOT NULL AND customer_lname IS NOT NULL AND customer_street IS NOT NULL")
    return known.select("customer_id", F.trim(F.regexp_replace(F.lower(text), " +", " ")).alias("text")).distinct()


def similar_texts(texts: DataFrame, max_edits: int = 2) -> DataFrame:
    """Pairs (a, b) of ids of different ``texts`` (id, text) at most ``max_edits`` (0 to 2) single-character edits apart.

    Two edits leave one of three parts of a text intact: the first, the last,
    or the middle one with at most one edit on either side. So each text is
    filed under its three parts, and looks up its own stretches where a text of
    its length or a shorter one could have that part. Only texts that share a
    part are compared.
    """
    length = F.length("text")

    def cut(total, k):
        return F.floor(total * CUTS[k] / 100).cast("int")

    def key(size, part, start):
        """A hash of a part of texts with ``size`` characters, as it stands at ``start`` of this text."""
        stretch = F.substring("text", start + 1, cut(size, part + 1) - cut(size, part))
        return F.xxhash64(F.lit(part), size, stretch)

    filed = [key(length, part, cut(length, part)) for part in range(3)]
    wanted = []
    for longer in range(max_edits + 1):
        size = length - longer
        # The middle part moves by one place at most, seen from either end.
        places = [(0, 0), *((1, moved) for moved in range(longer - 1, 2)), (2, longer)]
        wanted += [F.when(size >= 0, key(size, part, cut(size, part) + moved)) for part, moved in places]
    index = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"), F.explode(F.array_distinct(F.array(*filed))).alias("key"))
    looked_up = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"), F.explode(F.array_distinct(F.array(*wanted))).alias("key"))
    # Texts of one length find each other, so one of the two finds is enough.
    once = (F.length("text_a") < F.length("text_b")) | ((F.length("text_a") == F.length("text_b")) & (F.col("text_a") < F.col("text_b")))
    found = index.join(looked_up.where("key IS NOT NULL"), "key").where(once)
    return found.where(F.levenshtein("text_a", "text_b", max_edits) >= 0).select("a", "b").distinct()


def customer_identity_map(extract: DataFrame) -> DataFrame:
    """(customer_id, person_id, id_count): every customer id and the smallest id of the same person.

    Ids are one person if some of their names and addresses are at most two
    typing errors apart, directly or through other ids.
    """
    ensure_checkpoint_dir(extract.sparkSession)
    known = customer_texts(extract).checkpoint()
    # A text's owner stands for all ids that share it.
    texts = known.groupBy("text").agg(F.min("customer_id").alias("owner"))
    near = similar_texts(texts.select(F.col("owner").alias("id"), "text"))
    same = known.join(texts, "text").select(F.col("customer_id").alias("a"), F.col("owner").alias("b"))
    persons = connected_components(near.union(same)).select(F.col("node").alias("customer_id"), F.col("component").alias("person_id"))
    ids = extract.where("customer_id IS NOT NULL").select("customer_id").distinct()
    mapped = ids.join(persons, "customer_id", "left").select("customer_id", F.coalesce("person_id", "customer_id").alias("person_id"))
    counts = mapped.groupBy("person_id").agg(F.count("*").alias("id_count"))
    return mapped.join(counts, "person_id").select("customer_id", "person_id", "id_count")


def reorder_waiting_time(extract: DataFrame) -> DataFrame:
    """Per number of days after which customers ordered again: how many waited that long, returned then, or still wait.

    A customer's last order starts a wait without a known end. It counts as
    waiting up to the last day of the table and as returned never, so
    ``share_waiting`` (the Kaplan-Meier estimate) isn't biased towards those
    who came back.
    """
    dates = extract.select("customer_id", order_calendar_date("order_date").alias("day")).where("customer_id IS NOT NULL AND day IS NOT NULL")
    dates = dates.distinct()
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    last = dates.agg(F.max("day")).first()[0]
    until = F.coalesce("following", F.lit(last).cast("date"))
    lengths = dates.withColumn("following", following).groupBy(F.date_diff(until, "day").alias("days")).agg(
        F.count("*").alias("waits"), F.count("following").alias("returned"))
    # One row per number of days between two dates of the table, however many customers there are.
    longer = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    shorter = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    rows = lengths.withColumn("waiting", F.sum("waits").over(longer)).where("returned > 0")
    stay = 1 - F.col("returned") / F.col("waiting")
    return rows.select("days", "waiting", "returned", F.product(stay).over(shorter).alias("share_waiting"))


def daily_customer_sketches(extract: DataFrame) -> DataFrame:
    """(market, order_date, customers): a sketch of the customers of each market and day, of bounded size.

    Lines without a readable date have a sketch of their own. Sketches of any days can be joined later.
    """
    lines = extract.where("market IS NOT NULL AND customer_id IS NOT NULL")
    return lines.groupBy("market", order_calendar_date("order_date").alias("order_date")).agg(
        F.theta_sketch_agg("customer_id", SKETCH_POWER).alias("customers"))


def shared_customers(sketches: DataFrame) -> DataFrame:
    """Per pair of markets the estimated number of customers they share, over all days of ``sketches``."""
    ensure_checkpoint_dir(sketches.sparkSession)
    markets = sketches.groupBy("market").agg(F.theta_union_agg("customers", SKETCH_POWER).alias("customers")).checkpoint()
    other = markets.select(F.col("market").alias("market_b"), F.col("customers").alias("customers_b"))
    pairs = markets.withColumnRenamed("market", "market_a").join(other, F.col("market_a") < F.col("market_b"))
    shared = F.theta_sketch_estimate(F.theta_intersection("customers", "customers_b")).cast("double")
    return pairs.select("market_a", "market_b", shared.alias("est_shared_customers"))


def run_customer_identity_map(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_identity_map(read_extract(spark, source_dir))


def run_reorder_waiting_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return reorder_waiting_time(read_extract(spark, source_dir))


def run_shared_customers_by_market(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores the daily sketches as market_customers, then estimates from them."""
    stored = TableStore(spark).replace("market_customers", daily_customer_sketches(read_extract(spark, source_dir)))
    return shared_customers(stored)
