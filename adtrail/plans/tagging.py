"""Tagging jobs: each tagger on its own, all nine together, and user-defined taggers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.operators.tags import custom_tag, tag_events as run_taggers, tag_events_custom as run_custom
from adtrail.plans import sql_parts as SQL
from adtrail.plans.inputs import Inputs


def _tagged(spark: SparkSession, tables_dir: str, taggers: list[str] | None) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    names = taggers or []
    return run_taggers(
        inp.log,
        apps=inp.apps if (not names or "app" in names) else None,
        stop_words=inp.stop_words if (not names or "keywords" in names) else None,
        cells=inp.cells if (not names or "business_area" in names) else None,
        taggers=taggers,
    )


def tag_ad_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad slot type and slot name tags of each row."""
    return _tagged(spark, tables_dir, ["ad_slot"])


def tag_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App name tags, filled from the dictionary when empty."""
    return _tagged(spark, tables_dir, ["app"])


def tag_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad channel tag of each row."""
    return _tagged(spark, tables_dir, ["channel"])


def tag_os(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operating system tag of each row."""
    return _tagged(spark, tables_dir, ["os"])


def tag_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network type tag of each row."""
    return _tagged(spark, tables_dir, ["network"])


def tag_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mobile carrier tag of each row."""
    return _tagged(spark, tables_dir, ["carrier"])


def tag_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword tags of each row, stop words left out."""
    return _tagged(spark, tables_dir, ["keywords"])


def tag_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Province and city tags of each row."""
    return _tagged(spark, tables_dir, ["region"])


def tag_business_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business-area tags of each row's map cell."""
    return _tagged(spark, tables_dir, ["business_area"])


def tag_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All nine taggers over every row in one pass."""
    return _tagged(spark, tables_dir, None)


def delivery_stage_taggers() -> list:
    """Example user taggers with weights: the app weighted by how far the event went
    (request 1, impression 2, click 5), and the request hour."""
    stage_weight = (F.when(F.col("requestmode") == 3, 5)
                    .when(F.col("requestmode") == 2, 2).otherwise(1))
    app = custom_tag(F.concat(F.lit("UAPP"), F.col("appid")), stage_weight,
                     when=F.col("appid") != "")
    hour = custom_tag(F.concat(F.lit("UH"), F.substring("requestdate", 12, 2)), 1,
                      when=F.col("requestdate").rlike(r"^\d{4}-\d{2}-\d{2} \d{2}"))
    return [app, hour]


def tag_events_custom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-defined weighted taggers (see ``delivery_stage_taggers``) over the whole log."""
    return run_custom(Inputs(spark, tables_dir).log, delivery_stage_taggers())


def top_keyword_tags(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` keyword tags emitted most often."""
    from adtrail.operators.profiles import top_tags
    return top_tags(tag_keywords(spark, tables_dir), k)


# ---------------------------------------------------------------------------------------------
# The same results stated in plain SQL over the stored tables (DuckDB dialect).

def _tag_sql(taggers: list[str] | None) -> str:
    return f"SELECT * FROM ({SQL.tag_rows('sessionid, requestmode', SQL.enriched_log(), taggers)})"


TAG_AD_SLOT_SQL = _tag_sql(["ad_slot"])
TAG_APP_SQL = _tag_sql(["app"])
TAG_CHANNEL_SQL = _tag_sql(["channel"])
TAG_OS_SQL = _tag_sql(["os"])
TAG_NETWORK_SQL = _tag_sql(["network"])
TAG_CARRIER_SQL = _tag_sql(["carrier"])
TAG_KEYWORDS_SQL = _tag_sql(["keywords"])
TAG_REGION_SQL = _tag_sql(["region"])
TAG_BUSINESS_AREA_SQL = _tag_sql(["business_area"])
TAG_EVENTS_SQL = _tag_sql(None)
TOP_KEYWORD_TAGS_SQL = f"""SELECT tag, CAST(sum(weight) AS BIGINT) AS weight
FROM ({TAG_KEYWORDS_SQL}) GROUP BY tag ORDER BY weight DESC, tag LIMIT 100"""
