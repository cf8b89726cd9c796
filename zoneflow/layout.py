"""Where each zone lives under one root, on any storage Spark can reach."""

from __future__ import annotations

import os
from dataclasses import dataclass


@dataclass(frozen=True)
class Layout:
    """Locations of the zones, sinks and checkpoints of one deployment.

    The quarantine sits outside the raw root so curation never reads it, and
    query results sit apart from table data. Every streaming sink gets its own
    checkpoint folder.
    """

    root: str

    def _p(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    @property
    def inbox(self) -> str:
        return self._p("inbox")

    @property
    def raw(self) -> str:
        return self._p("raw")

    @property
    def quarantine(self) -> str:
        return self._p("quarantine")

    @property
    def rejected(self) -> str:
        return self._p("rejected")

    @property
    def curated(self) -> str:
        return self._p("curated", "sales")

    @property
    def summary(self) -> str:
        return self._p("aggregated", "daily_sales_summary")

    @property
    def results(self) -> str:
        return self._p("query-results")

    @property
    def extracts(self) -> str:
        return self._p("extracts")

    @property
    def catalog(self) -> str:
        return self._p("catalog")

    def checkpoint(self, sink: str) -> str:
        return self._p("_checkpoints", sink)
