"""Analysis scope configuration: years, focus entity and priority functions."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Scope:
    """Settings shared by all reports.

    Attributes:
        complete_years: years for which every entity is expected to have filed a declaration.
        reference_year: the year used for rankings.
        partial_year: the year whose declarations are still being received.
        focus_entity: code of the entity that is compared with all the others.
        priority_functions: names of the functions highlighted in reports, in display order.
    """

    complete_years: tuple[int, ...] = (2020, 2021, 2022, 2023, 2024)
    reference_year: int = 2024
    partial_year: int = 2025
    focus_entity: str = "0000007"
    priority_functions: tuple[str, ...] = ("Saúde", "Educação")

    @property
    def expected_years(self) -> tuple[int, ...]:
        """The sorted years a ledger should contain: the complete years and the partial year."""
        return tuple(sorted({*self.complete_years, self.partial_year}))


DEFAULT_SCOPE = Scope()
