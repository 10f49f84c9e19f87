"""Unique names for columns, sheets and folders."""

from __future__ import annotations


class NameBook:
    """Hands out each name once; a taken one gets a number, within ``longest`` characters.

    The last number tried for a name is remembered, so many equal names take linear time.
    """

    def __init__(self, number: str = " ({})", longest: int | None = None):
        self.number, self.longest = number, longest
        self.given: set[str] = set()
        self.tried: dict[str, int] = {}

    def _numbered(self, name: str) -> str:
        count = self.tried[name] = self.tried.get(name, 0) + 1
        if count == 1:
            return name
        end = self.number.format(count)
        return (name if self.longest is None else name[: self.longest - len(end)].rstrip()) + end

    def take(self, name: str) -> str:
        """The name itself if it is free, else its first free numbered form."""
        free = next(n for n in iter(lambda: self._numbered(name), None) if n not in self.given)
        self.given.add(free)
        return free
