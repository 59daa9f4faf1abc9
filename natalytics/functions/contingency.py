"""Statistics for 2x2 contingency tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from natalytics.functions.columns import named, ratio

# Standard normal critical value for a two-sided 95% confidence interval.
Z_95 = 1.96


class ContingencyTable(NamedTuple):
    """Cell counts for two conditions: the first is the test or exposure, the second the ground truth or outcome."""

    both: Column
    first_only: Column
    second_only: Column
    neither: Column

    @classmethod
    def count(cls, first: Column, second: Column) -> ContingencyTable:
        """Build the four cell count aggregates, excluding rows where either condition is null."""
        return cls(
            *(
                F.count_if(row_cond & col_cond)
                for row_cond in (first, ~first)
                for col_cond in (second, ~second)
            )
        )

    def named(self, *names: str) -> list[Column]:
        """Return the four cell counts aliased to the given names."""
        return named(dict(zip(names, self, strict=True)))

    def accuracy(self) -> list[Column]:
        """Return ``sensitivity``, ``specificity`` and positive predictive value (``ppv``) for the first condition."""
        a, b, c, d = self
        return named(
            {
                "sensitivity": ratio(a, a + c),
                "specificity": ratio(d, b + d),
                "ppv": ratio(a, a + b),
            }
        )

    def agreement(self) -> Column:
        """Return the proportion of rows where the two conditions agree."""
        a, b, c, d = self
        return ratio(a + d, a + b + c + d)

    def kappa(self) -> Column:
        """Return Cohen's kappa, or null if the expected chance agreement is 1."""
        a, b, c, d = self._doubles()
        return ratio(2 * (a * d - b * c), (a + b) * (b + d) + (a + c) * (c + d))

    def odds_ratio(self) -> list[Column]:
        """Return ``odds_ratio`` with Woolf's ``ci_low`` and ``ci_high``, adding 0.5 to all cells if any is zero."""
        correction = F.when(F.least(*self) == 0, 0.5).otherwise(0.0)
        a, b, c, d = (count + correction for count in self)
        estimate = a * d / (b * c)
        error_factor = F.exp(Z_95 * F.sqrt(1 / a + 1 / b + 1 / c + 1 / d))
        return named(
            {
                "odds_ratio": estimate,
                "ci_low": estimate / error_factor,
                "ci_high": estimate * error_factor,
            }
        )

    def pooled_odds_ratio(self) -> Column:
        """Return the Mantel-Haenszel pooled odds ratio, aggregated over one row per stratum."""
        a, b, c, d = self._doubles()
        stratum_size = a + b + c + d
        return ratio(
            F.sum(ratio(a * d, stratum_size)), F.sum(ratio(b * c, stratum_size))
        )

    def _doubles(self) -> list[Column]:
        # Products of counts overflow a 64-bit integer at a few billion rows.
        return [count.cast("double") for count in self]
