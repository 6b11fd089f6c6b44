"""Shared query inputs derived from the landing tables."""

from pyspark.sql import DataFrame

from comarca.plans import areas, contacts, crime, income
from comarca.session import run_concurrently
from comarca.sources.archive import read_archive, extract_archive
from comarca.sources.documents import Documents
from comarca.sources.formats import FORMATS
from comarca.sources.landing import LandingZone
from comarca.sources.reports import Reports
from comarca.storage.scratch import materialize, new_scratch_path


class Inputs(LandingZone):
    """Accessors for the landing tables and the datasets derived from them."""

    def output(self) -> str:
        """Return a new scratch path for one job's output tables."""
        return new_scratch_path(self.spark, "output")

    def documents(self, source: str) -> Documents:
        """Read a source's archived files as documents."""
        return read_archive(self.archive(source), FORMATS[source])

    def unpacked(self, source: str) -> str:
        """Extract a source's archived files to a folder and return its path."""
        return extract_archive(self.archive(source))

    def reports(self) -> Reports:
        """Parse the landed crime reports."""
        return crime.parse_landed_reports(self.crime_lines())

    def crime_labels(self) -> DataFrame:
        """Return the area names in the crime table."""
        return crime.crime_labels(self.reports())

    def crime_counts(self) -> DataFrame:
        """Return case counts per municipality, crime type and year."""
        return crime.crime_counts(self.reports())

    def summary_keys(self) -> DataFrame:
        """Return the income summary keys: municipality name, postal code and year."""
        return income.summary_keys(self.income_rows())

    def profile(self) -> DataFrame:
        """Materialize the contact profile for the standard answers."""
        return materialize(
            contacts.contact_profile(self.contact_log(), contacts.STANDARD_ANSWERS)
        )

    def income_crime_panel(self, counts: DataFrame | None = None) -> DataFrame:
        """Build the panel without housing shares. Pass `counts` to reuse existing crime counts."""
        raw_income = self.income_rows()
        summary, sections, crimes = run_concurrently(
            self.spark,
            lambda: materialize(income.income_summary(raw_income)),
            lambda: materialize(areas.section_counts(raw_income)),
            lambda: materialize(areas.yearly_crimes(counts or self.crime_counts())),
        )
        return areas.income_crime_panel(summary, sections, crimes)

    def panel_and_profile(self, counts: DataFrame | None = None) -> list[DataFrame]:
        """Return the panel without housing shares and the contact profile used to derive them."""
        return run_concurrently(
            self.spark, lambda: self.income_crime_panel(counts), self.profile
        )

    def panel(self) -> DataFrame:
        """Return one row per municipality and year with income, crime and housing shares."""
        return areas.with_answer_shares(*self.panel_and_profile(), areas.HOUSING_SHARES)
