"""The inputs of the jobs, read lazily from one folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from adtrail.sources import tables as T
from adtrail.sources.dictionaries import read_app_dict, read_stopwords


@dataclass
class Inputs:
    """Stored tables in ``tables_dir``; each property reads its table when first used."""

    spark: SparkSession
    tables_dir: str

    def table(self, name: str) -> DataFrame:
        return T.read_table(self.spark, self.tables_dir, name)

    @property
    def log(self) -> DataFrame:
        return self.table(T.AD_LOG)

    @property
    def lines(self) -> DataFrame:
        return self.table(T.AD_LOG_LINES)

    @property
    def app_dict_lines(self) -> DataFrame:
        return self.table(T.APP_DICT)

    @property
    def apps(self) -> DataFrame:
        """The dictionary as one ``(appid, appname)`` per app id."""
        return read_app_dict(self.app_dict_lines)

    @property
    def app_lookup(self) -> DataFrame:
        return self.table(T.APP_LOOKUP)

    @property
    def stop_words(self) -> DataFrame:
        return read_stopwords(self.table(T.STOP_WORDS))

    @property
    def cells(self) -> DataFrame:
        return self.table(T.GEO_CELLS)

    @property
    def responses(self) -> DataFrame:
        return self.table(T.GEO_RESPONSES)

    @property
    def history(self) -> DataFrame:
        return self.table(T.PROFILE_HISTORY)
