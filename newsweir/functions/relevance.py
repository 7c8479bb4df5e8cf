"""Relevance filter that limits the store to records that mention the target country or come from its outlets."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsweir.functions.logic import is_true


@dataclass(frozen=True)
class Relevance:
    """Relevance criteria: a country's location code and the hostname substring that identifies its outlets.

    By default ``outlet_mark`` is a case-sensitive substring match, so '.cl' matches '.club' but not '.CL'. With
    ``strict_outlets`` it must match a whole hostname label, case-insensitively.
    """

    country_code: str = "CI"
    outlet_mark: str = ".cl"
    strict_outlets: bool = False

    def holds(self) -> Column:
        """Return the filter predicate for raw rows. Nulls are not coalesced, to allow predicate pushdown."""
        return self._country() | self._outlet("sourcecommonname")

    def mentions_country(self) -> Column:
        """Check whether any inner field of a raw row's locations equals the country code; never null."""
        return is_true(self._country())

    def local_outlet(self, host_col: str = "sourcecommonname") -> Column:
        """Check whether the hostname in ``host_col`` matches one of the country's outlets; never null."""
        return is_true(self._outlet(host_col))

    def _country(self) -> Column:
        return F.col("v2locations").contains(f"#{self.country_code}#")

    def _outlet(self, host_col: str) -> Column:
        if self.strict_outlets:
            return F.col(host_col).rlike(rf"(?i)\Q{self.outlet_mark}\E(?:\.|\z)")
        return F.col(host_col).contains(self.outlet_mark)


HOME = Relevance()


def relevance_basis(mentions_country: Column, is_local_outlet: Column) -> Column:
    """Label a record with the criteria it meets. 'outlet_only' records may be unrelated to the country."""
    country_label = F.when(is_local_outlet, "both").otherwise("country_only")
    return (
        F.when(mentions_country, country_label)
        .when(is_local_outlet, "outlet_only")
        .otherwise("neither")
    )
