"""Look up job parameters by column value without a join."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, from_json, lit, try_element_at


def id_array_literal(ids: Iterable[int]) -> Column:
    return lit(list(ids)).cast("array<bigint>")


def lookup_ids_by_name(column: str, names_by_id: Mapping[int, Iterable[str]]) -> Column:
    """Return a non-null array of the ids whose names include the column's value.

    The inverted index is a single literal in the plan, so the expression does not grow with the number of campaigns.
    """
    ids_by_name = defaultdict(list)
    for identifier, names in names_by_id.items():
        for name in names:
            ids_by_name[name].append(identifier)
    lookup = from_json(lit(json.dumps(ids_by_name)), "map<string,array<bigint>>")
    return coalesce(try_element_at(lookup, col(column)), id_array_literal([]))
