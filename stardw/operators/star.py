"""Star queries and drill-across over conformed dimensions.

A star query groups one or more facts' measures by dimension attributes.  It
runs in two aggregation phases so that no join ever sees raw fact rows:

1. each fact is aggregated on its own by the surrogate keys (and fact
   columns) the requested attributes need - a partially aggregated, map-side
   combined ``groupBy`` in which a hot customer or account collapses to a
   handful of rows before any shuffle;
2. the small partial results get their attributes by joining the dimensions
   on the surrogate key, the facts are stacked, and a second ``groupBy`` (or
   ``rollup`` for subtotals) produces the answer.

Counts re-aggregate as sums, sums as sums (NULL only when every contributing
amount is NULL), so the two phases give exactly the one-phase result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stardw.functions.keys import UNKNOWN_SK, month_of


@dataclass(frozen=True)
class Measure:
    """An output measure: ``count`` of a fact's rows or ``sum`` of one of its columns."""

    name: str
    fact: str
    kind: str  # "count" or "sum"
    column: str | None = None


@dataclass(frozen=True)
class Dimension:
    """A dimension joined on ``sk``; ``table`` has ``sk`` plus attribute columns."""

    sk: str
    table: DataFrame


@dataclass
class Attribute:
    """How to derive one grouping attribute.

    ``needs`` are fact columns to keep through phase 1; ``dim`` names the
    dimension to join (by its key column); ``expr`` computes the value from
    the joined columns.
    """

    needs: tuple[str, ...]
    expr: Callable[[], Column]
    dim: str | None = None
    columns: tuple[str, ...] = ()


def _partial(fact: DataFrame, keys: Sequence[str], measures: Sequence[Measure], fact_name: str) -> DataFrame:
    aggs = []
    for m in measures:
        if m.fact != fact_name:
            continue
        if m.kind == "count":
            aggs.append(F.count(F.lit(1)).alias(m.name))
        elif m.kind == "sum":
            aggs.append(F.sum(m.column).alias(m.name))
        else:
            raise ValueError(f"unknown measure kind {m.kind}")
    return fact.groupBy(*keys).agg(*aggs)


def star_query(
    facts: Mapping[str, DataFrame],
    dims: Mapping[str, Dimension],
    attributes: Mapping[str, Attribute],
    by: Sequence[str],
    measures: Sequence[Measure],
    subtotals: bool = False,
    where: Column | None = None,
    level_col: str | None = None,
    levels: Mapping[int, str] | None = None,
) -> DataFrame:
    """Measures of several facts grouped by ``by`` (names of ``attributes``).

    Output columns are named by the last part of each attribute name
    (``customer.prefecture_code`` becomes ``prefecture_code``).  ``where`` filters on attribute values before the final grouping.  With
    ``subtotals`` the final grouping is a ``rollup`` over ``by``; ``level_col``
    then receives ``levels[grouping_id]``.
    """
    names = [m.name for m in measures]
    out_names = [a.split(".")[-1] for a in by]
    if len(set(out_names)) != len(out_names):
        raise ValueError(f"grouping attributes must have distinct column names: {list(by)}")
    stacked = None
    for fname, fact in facts.items():
        needed: list[str] = []
        for a in by:
            for c in attributes[a].needs:
                if c not in needed:
                    needed.append(c)
        part = _partial(fact, needed, measures, fname)
        joined_dims = []
        for a in by:
            d = attributes[a].dim
            if d and d not in joined_dims:
                joined_dims.append(d)
        for d in joined_dims:
            dim = dims[d]
            cols = sorted({c for a in by if attributes[a].dim == d for c in attributes[a].columns})
            part = part.join(dim.table.select(dim.sk, *cols), dim.sk, "left")
        part = part.select(
            *[attributes[a].expr().alias(o) for a, o in zip(by, out_names)],
            *[
                (F.col(n) if n in part.columns else (F.lit(0).cast("long") if m.kind == "count" else F.lit(None)))
                .alias(n)
                for n, m in zip(names, measures)
            ],
        )
        stacked = part if stacked is None else stacked.unionByName(part, allowMissingColumns=False)
    if where is not None:
        stacked = stacked.where(where)
    finals = [
        (F.coalesce(F.sum(m.name), F.lit(0)).cast("long") if m.kind == "count" else F.sum(m.name)).alias(m.name)
        for m in measures
    ]
    if subtotals:
        out = stacked.rollup(*out_names).agg(*finals, F.grouping_id().alias("__gid"))
        if level_col:
            lv = F.lit(None).cast("string")
            for gid, label in (levels or {}).items():
                lv = F.when(F.col("__gid") == gid, F.lit(label)).otherwise(lv)
            out = out.withColumn(level_col, lv)
        return out.drop("__gid")
    return stacked.groupBy(*out_names).agg(*finals)


def bank_attributes() -> dict[str, Attribute]:
    """The conformed attributes of the bank star schema.

    Customer and account attributes come from the version of the fact's
    surrogate key (NULL for key 0, except the Unknown row's own natural key
    ``UNKNOWN``); the channel code comes from the channel key, ``UNK`` for 0.
    """
    def cust(c: str) -> Attribute:
        return Attribute(("customer_sk",), lambda: F.col(f"c_{c}"), "customer", (f"c_{c}",))

    def acct(c: str) -> Attribute:
        return Attribute(("account_sk",), lambda: F.col(f"a_{c}"), "account", (f"a_{c}",))

    attrs: dict[str, Attribute] = {
        "date_sk": Attribute(("date_sk",), lambda: F.col("date_sk")),
        "month": Attribute(("date_sk",), lambda: month_of("date_sk")),
        "weekday": Attribute(("date_sk",), lambda: F.col("cal_weekday"), "date", ("cal_weekday",)),
        "channel_code": Attribute(
            ("channel_sk",),
            lambda: F.when(F.col("channel_sk") == UNKNOWN_SK, F.lit("UNK")).otherwise(F.col("ch_code")),
            "channel",
            ("ch_code",),
        ),
        "dest_bank_code": Attribute(("dest_bank_code",), lambda: F.col("dest_bank_code")),
        "prefecture_name": Attribute(("customer_sk",), lambda: F.col("c_prefecture_name"), "customer",
                                     ("c_prefecture_name",)),
    }
    for c in ("customer_id", "name", "gender_code", "status_code", "address_line", "city_name",
              "prefecture_code"):
        attrs[f"customer.{c}"] = cust(c)
    for c in ("account_id", "account_type_code", "currency_code", "status_code"):
        attrs[f"account.{c}"] = acct(c)
    return attrs


def bank_dimensions(customers: DataFrame, accounts: DataFrame, channel_keys: DataFrame,
                    calendar: DataFrame | None = None, prefectures: DataFrame | None = None) -> dict[str, Dimension]:
    """Dimension tables renamed for :func:`bank_attributes`."""
    c = customers.select("customer_sk", *[F.col(x).alias(f"c_{x}") for x in (
        "customer_id", "name", "gender_code", "status_code", "address_line", "city_name", "prefecture_code")])
    if prefectures is not None:
        c = c.join(prefectures.select(F.col("code").alias("c_prefecture_code"),
                                      F.col("name").alias("c_prefecture_name")), "c_prefecture_code", "left")
    else:
        c = c.withColumn("c_prefecture_name", F.lit(None).cast("string"))
    a = accounts.select("account_sk", *[F.col(x).alias(f"a_{x}") for x in (
        "account_id", "account_type_code", "currency_code", "status_code")])
    ch = channel_keys.select(F.col("__channel_sk").alias("channel_sk"), F.col("__chan_code").alias("ch_code"))
    dims = {"customer": Dimension("customer_sk", c), "account": Dimension("account_sk", a),
            "channel": Dimension("channel_sk", ch)}
    if calendar is not None:
        dims["date"] = Dimension("date_sk", calendar.select("date_sk", F.col("weekday").alias("cal_weekday")))
    return dims
