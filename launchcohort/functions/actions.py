"""Action-list parsing and the purchase folds, as native array expressions.

Reports carry two lists of ``{"action_type": ..., "value": ...}`` objects: ``actions``
(counts) and ``action_values`` (money). Purchases and revenue are folds over the elements
whose type contains the purchase pattern. Everything stays inside the JVM: higher-order
array functions instead of Python row code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from launchcohort.functions.numbers import count_or_null, money_or_null
from launchcohort.schemas import ACTION, ACTION_LIST, MONEY
from launchcohort.settings import PURCHASE_PATTERN

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _empty_list() -> Column:
    return F.array().cast(ACTION_LIST)


def _null_pair() -> Column:
    return F.struct(F.lit(None).cast("string").alias("action_type"),
                    F.lit(None).cast("string").alias("value"))


def actions_or_empty(json_text: Column) -> Column:
    """Typed (action_type, value) list from JSON text; anything that is not a list is empty.

    Null, empty, invalid JSON, a lone object or a string all give an empty list, never null.
    Only text opening with ``[`` is parsed: ``from_json`` would otherwise wrap a lone object
    into a one-element list. A list holding a non-object element is parsed element by element
    (a rare second pass), and such an element becomes (null, null).
    """
    # Inside an object, text after the end of the list makes the whole invalid, or adds another key.
    wrapped = F.concat(F.lit('{"l":'), json_text, F.lit("}"))
    inside = lambda kind: F.from_json(wrapped, T.StructType([T.StructField("l", kind)]), STRICT)["l"]
    whole = inside(ACTION_LIST)
    by_element = F.transform(
        inside(T.ArrayType(T.StringType())),
        lambda e: F.coalesce(F.from_json(e, ACTION, STRICT), _null_pair()),
    )
    parsed = F.transform(F.coalesce(whole, by_element), lambda a: F.coalesce(a, _null_pair()))
    alone = F.when(json_text.rlike(r'\]\s*,\s*"'), F.size(F.json_object_keys(wrapped)) == 1).otherwise(F.lit(True))
    is_list_text = F.coalesce(json_text.rlike(r"^\s*\[") & alone, F.lit(False))
    return F.when(is_list_text, F.coalesce(parsed, _empty_list())).otherwise(_empty_list())


def _matches(pattern: str, exact: bool):
    if exact:
        return lambda a: F.coalesce(a["action_type"] == F.lit(pattern), F.lit(False))
    needle = pattern.lower()
    return lambda a: F.coalesce(F.lower(a["action_type"]).contains(needle), F.lit(False))


def purchase_count(actions: Column, pattern: str = PURCHASE_PATTERN, exact: bool = False) -> Column:
    """Sum of the matching elements' values, each truncated toward zero before summing.

    ``actions`` is a typed list (see actions_or_empty). Elements whose type is null or whose
    value is not a number add 0; an empty list gives 0, as does a sum beyond a bigint. With ``exact`` the type must equal the
    pattern (case-sensitive) instead of containing it in any case.
    """
    hits = F.filter(actions, _matches(pattern, exact))
    total = F.aggregate(
        hits,
        F.lit(0).cast("decimal(38,0)"),
        lambda acc, a: (acc + F.coalesce(count_or_null(a["value"]), F.lit(0).cast("bigint"))).cast("decimal(38,0)"),
    )
    return F.coalesce(total.try_cast("bigint"), F.lit(0).cast("bigint"))


def purchase_value(actions: Column, pattern: str = PURCHASE_PATTERN, exact: bool = False) -> Column:
    """Exact decimal sum of the matching elements' values, without truncation.

    Values that are not a finite number within decimal(18,6) (``nan``, ``n/a``, ``1e400``)
    add 0. A sum beyond that range gives 0, like any other amount that is out of range.
    """
    hits = F.filter(actions, _matches(pattern, exact))
    zero = F.lit(0).cast(MONEY)
    total = F.aggregate(
        hits,
        F.lit(0).cast("decimal(38,6)"),
        lambda acc, a: (acc + F.coalesce(money_or_null(a["value"]), zero)).cast("decimal(38,6)"),
    )
    return F.coalesce(total.try_cast(MONEY), zero)


def purchase_types(actions: Column, pattern: str = PURCHASE_PATTERN) -> Column:
    """How many elements of the list have a purchase-like type."""
    return F.size(F.filter(actions, _matches(pattern, False))).cast("int")
