"""Display formats of KPI cards.

Cards hold a handful of scalars that are already on the driver, so they are
formatted with Python's own number formatting, which rounds the exact binary
value (92.25 shows as '92.2', as a spreadsheet user's tools do).
"""

from __future__ import annotations

# Arrows put in front of a growth figure (up for >= 0 after rounding, down otherwise).
UP_ARROW = "▲ "
DOWN_ARROW = "▼ "


def thousands(x: float | int | None, decimals: int = 0) -> str | None:
    """1234567.891 -> '1,234,567.89' (thousands commas, fixed decimals)."""
    return None if x is None else f"{x:,.{decimals}f}"


def percent_text(x: float | None, decimals: int = 1) -> str | None:
    """12.345 -> '12.3%'."""
    return None if x is None else f"{x:.{decimals}f}%"


def plain(x: float | None, decimals: int = 2) -> str | None:
    """1234.5 -> '1234.50' (no thousands separator)."""
    return None if x is None else f"{x:.{decimals}f}"


def growth_text(x: float | None) -> str | None:
    """Arrow by the sign of the value rounded to one decimal, then the magnitude: '▲ 12.3%'."""
    if x is None:
        return None
    arrow = UP_ARROW if round(x, 1) >= 0 else DOWN_ARROW
    return arrow + percent_text(abs(x), 1)
