"""Fixtures for the corpus tests."""

import pytest

from wardhouse.llm.tiles import compare_tiles


@pytest.fixture
def tile_rows(monkeypatch):
    """Return a function that spies on a module's `compare_tiles` and records each call's input row count."""

    def install_spy(module):
        row_counts = []

        def compare_tiles_spy(tiles_df, *args):
            row_counts.append(tiles_df.count())
            return compare_tiles(tiles_df, *args)

        monkeypatch.setattr(module, "compare_tiles", compare_tiles_spy)
        return row_counts

    return install_spy
