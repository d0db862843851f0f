"""The cleaning stages of one report load, built lazily from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reportlens.operators import cleaning, contingency, versions
from reportlens.schema import PRESET, Preset
from reportlens.sources.tables import ReportTables


class Stages:
    """raw -> reports -> typed -> clean -> dated over the tables in ``base_dir``.

    Each stage is a lazy DataFrame; nothing is computed until a job acts on it.
    """

    def __init__(self, spark: SparkSession, base_dir: str, preset: Preset = PRESET, typed: DataFrame | None = None):
        self.spark = spark
        self.tables = ReportTables(spark, base_dir)
        self.preset = preset
        self._typed = typed
        self._labels: dict[str, list[tuple[str, int]]] = {}

    @property
    def materialised(self) -> bool:
        """Whether the typed stage is a written table rather than a projection of the raw table."""
        return self._typed is not None

    def raw(self) -> DataFrame:
        return self.tables.reports()

    def reports(self) -> DataFrame:
        return cleaning.only_reports(self.raw())

    def typed(self) -> DataFrame:
        """The typed stage, or the materialised table it was replaced with (see ``with_typed``)."""
        if self._typed is not None:
            return self._typed
        return cleaning.typed_projection(self.reports(), self.preset.min_valid_year, self.preset.max_valid_year)

    def clean(self) -> DataFrame:
        return cleaning.filter_cutoff_keep_null(self.typed(), "year", self.preset.year_cutoff)

    def current_clean(self) -> DataFrame:
        """The clean rules applied to the newest version of every report."""
        return cleaning.clean_reports(versions.latest_versions(self.raw()), self.preset.year_cutoff)

    def dated(self) -> DataFrame:
        return cleaning.dated_reports(self.clean())

    def with_typed(self, typed: DataFrame) -> "Stages":
        """Stages whose typed stage (and so clean and dated) is ``typed``, e.g. a written table."""
        out = Stages(self.spark, self.tables.base_dir, self.preset, typed)
        out._labels = self._labels
        return out

    def label_orders(self) -> DataFrame:
        return self.tables.label_orders()

    def domain_labels(self, domain: str) -> list[tuple[str, int]]:
        """The ordered (label, ordinal) list of one label domain, fetched once per ``Stages``."""
        if domain not in self._labels:
            self._labels[domain] = contingency.domain_labels(self.label_orders(), domain)
        return self._labels[domain]

    def state_cohorts(self) -> DataFrame:
        return self.tables.state_cohorts()
