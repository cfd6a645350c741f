"""Check that the query documentation stays in sync with the code."""

import inspect
import re
from pathlib import Path

from tallyhouse.catalog import discover_queries


def test_query_guide_matches_docstrings():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    listing = guide.partition("## Uploaded files")[2]
    descriptions = dict(re.findall(r"^\| `(\w+)` \| (.*?) \|", listing, re.MULTILINE))
    assert descriptions == {
        name: inspect.getdoc(query).splitlines()[0].replace("``", "`")
        for name, query in discover_queries().items()
    }
