"""Chat formatting: the cheapest repair that makes a conversation's roles legal, and its rendering.

A legal conversation may open with a system turn; then user and assistant take
turns.  Dynamic programming over these states chooses for each message whether
it stays, joins the turn before it, takes another role or gets an empty turn
put in front, so that the whole costs least.

Conversations are worked on in parts of ``PART_TURNS`` turn numbers.  The cost
of crossing a part from each state to each other is all that a part has to tell,
so a conversation of any length is repaired as a whole without being gathered.

Where far more messages share those turn numbers, as when a third of a table has
none, the part is cut into pieces of about ``PART_TURNS`` messages along the same order.

An exact repeat of a message counts once where its conversation id and turn number
are known; without them equal messages are messages of their own.  Messages without
a conversation id are conversations of their own, those without a turn number come last, and those
with the same number stand in the order of a hash.  An unknown or missing role may
become any.  Null texts are empty.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.batches import quoted
from clickpulse.llm.components import stored

PART_TURNS = 1000
STATES = ("start", "system", "user", "assistant")
FOLLOWS = {"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
MERGE, RELABEL, NAME_UNKNOWN, INSERT = 2, 4, 1, 5
_INFINITE = 1 << 50


def repairs(role: str | None) -> list[tuple[int, int, int, str]]:
    """(cost, state before, state after, repair) of everything that can be done with a message of ``role``."""
    known = role in STATES[1:]
    out = []
    for p, before in enumerate(STATES):
        for q, after in enumerate(STATES[1:], 1):
            own = after == role
            if after in FOLLOWS[before]:
                out.append((0 if own else RELABEL if known else NAME_UNKNOWN, p, q, "keep" if own else "relabel"))
            elif before == after and (own or not known):
                out.append((MERGE, p, q, "merge"))
            for between in FOLLOWS[before]:
                if own and after in FOLLOWS[between] and after not in FOLLOWS[before]:
                    out.append((INSERT, p, q, f"insert {between}"))
    return sorted(out)


_REPAIRS = {role: repairs(role) for role in (*STATES[1:], None)}


def cheapest(roles: list[str | None], enter: int) -> tuple[list[int], list[list[tuple[int, str] | None]]]:
    """The least cost of ending in each state, and for each message the state before and repair that lead to it."""
    cost = [0 if s == enter else _INFINITE for s in range(len(STATES))]
    steps = []
    for role in roles:
        now, came = [_INFINITE] * len(STATES), [None] * len(STATES)
        for c, p, q, repair in _REPAIRS.get(role, _REPAIRS[None]):
            if cost[p] + c < now[q]:
                now[q], came[q] = cost[p] + c, (p, repair)
        cost = now
        steps.append(came)
    return cost, steps


def render(roles: list[str | None], texts: list[str | None], enter: int, leave: int) -> tuple[list[str], str]:
    """The repair of each message, and the text; a marker in a message itself cannot open a turn."""
    _, steps = cheapest(roles, enter)
    chosen, state = [], leave
    for came in reversed(steps):
        before, repair = came[state]
        chosen.append((state, repair))
        state = before
    out = []
    for (state, repair), text in zip(reversed(chosen), texts):
        if repair.startswith("insert"):
            out.append(f"<|{repair.split()[1]}|>\n\n")
        if repair != "merge":
            out.append(f"<|{STATES[state]}|>\n")
        out.append((text or "").replace("<|", "< |") + "\n")
    return [r for _, r in reversed(chosen)], "".join(out)


def _crowded(turns: DataFrame, part: Column, part_turns: int) -> DataFrame:
    """Turns of parts with over twice as many messages as turn numbers: their messages, and those ``before`` them."""
    known = turns.where("conv is not null").select("conv", part.alias("part"), "turn")
    full = known.groupBy("conv", "part").count().where(F.col("count") > 2 * part_turns).select("conv", "part")
    sizes = known.join(stored(full, "crowded-parts"), ["conv", "part"]).groupBy("conv", "part", "turn").agg(F.count(F.lit(1)).alias("own"))
    earlier = Window.partitionBy("conv", "part").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("before")
    names = [F.col(c).alias(f"{c}_") for c in ("conv", "part", "turn")]
    return stored(sizes.select("*", before).select(*names, "own", "before"), "crowded-turns")


def _told_apart(messages: DataFrame) -> DataFrame:
    """Messages without resent ones; ``copy`` numbers equal ones that are not resent, and is null for the first."""
    resent = F.col("conv").isNotNull() & F.col("turn").isNotNull()
    last = F.when(resent, 0).otherwise(F.col("count") - 1)
    counted = messages.groupBy("conv", "turn", "role", "text").count()
    numbered = counted.select("conv", "turn", "role", "text", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("copy"))
    return numbered.withColumn("copy", F.when(F.col("copy") > 0, F.col("copy")))


def format_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """One row for each conversation and part of ``part_turns`` turn numbers, nearly always one.

    ``text`` is the rendered part; those of one conversation follow each other
    by ``part`` and ``piece``, and ``n_rows`` says how many there are.  ``n_merged``, ``n_relabelled`` and ``n_inserted`` count the
    repairs in it, and ``cost`` is that of the whole conversation.
    """
    names = {"conv": conv_col, "turn": turn_col, "role": role_col, "text": text_col}
    messages = turns.select(*[F.col(quoted(c)).alias(n) for n, c in names.items()])
    alone = F.when(F.col("conv").isNull(), F.xxhash64("turn", "role", "text", "copy"))
    part = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit((1 << 62) // part_turns))
    # A message's place is estimated from the hash by which its turn is ordered; pieces are runs of about equal size.
    piece = F.floor((F.col("before") + (F.col("order") / 2.0**64 + 0.5) * F.col("own")) / part_turns)
    crowded = _crowded(messages, part, part_turns)
    at = [F.col("conv") == F.col("conv_"), F.col("part") == F.col("part_"), F.col("turn").eqNullSafe(F.col("turn_"))]
    parts = (
        _told_apart(messages)
        .select("*", alone.alias("alone"), part.alias("part"), F.xxhash64("role", "text", "copy").alias("order"))
        .join(crowded, at, "left")
        .groupBy("conv", "alone", "part", F.coalesce(piece, F.lit(0)).cast("bigint").alias("piece"))
        .agg(F.sort_array(F.collect_list(F.struct("turn", "order", F.lower(F.trim("role")).alias("role"), "text"))).alias("m"))
        .select("conv", "alone", "part", "piece", F.col("m.role").alias("roles"), F.col("m.text").alias("texts"))
    )

    @F.pandas_udf("array<bigint>")
    def crossing(roles: pd.Series) -> pd.Series:
        return roles.map(lambda r: np.ravel([cheapest(list(r), s)[0] for s in range(len(STATES))]))

    @F.pandas_udf("array<struct<part:bigint,piece:bigint,enter:int,leave:int,cost:bigint,rows:bigint>>")
    def ways(costs: pd.Series) -> pd.Series:
        return costs.map(_ways)

    conv = ["conv", "alone"]
    chosen = (
        parts.select(*conv, "part", "piece", crossing("roles").alias("costs"))
        .groupBy(*conv)
        .agg(F.sort_array(F.collect_list(F.struct("part", "piece", "costs"))).alias("costs"))
        .select(F.col("conv").alias("conv_"), F.col("alone").alias("alone_"), F.explode(ways("costs")).alias("way"))
        .select("conv_", "alone_", F.col("way.part").alias("part_"), F.col("way.piece").alias("piece_"), "way.enter", "way.leave", "way.cost", "way.rows")
    )
    same = [F.col(c).eqNullSafe(F.col(f"{c}_")) for c in conv] + [F.col(c) == F.col(f"{c}_") for c in ("part", "piece")]
    joined = parts.join(chosen, same).select("conv", "part", "piece", "roles", "texts", "enter", "leave", "cost", "rows")

    def write(batches):
        for batch in batches:
            done = [
                render(list(r), list(t), e, s)
                for r, t, e, s in zip(batch["roles"], batch["texts"], batch["enter"], batch["leave"])
            ]
            counts = [Counter(r.split()[0] for r in repaired) for repaired, _ in done]
            yield pd.DataFrame({
                "conv": batch["conv"], "part": batch["part"], "piece": batch["piece"], "n_rows": batch["rows"],
                "n_messages": [len(r) for r, _ in done], "cost": batch["cost"],
                "n_merged": [c["merge"] for c in counts], "n_relabelled": [c["relabel"] for c in counts],
                "n_inserted": [c["insert"] for c in counts], "text": [t for _, t in done],
            })

    conv_type = turns.schema[conv_col].dataType.simpleString()
    schema = (
        f"conv {conv_type}, part bigint, piece bigint, n_rows bigint, n_messages bigint, cost bigint, "
        "n_merged bigint, n_relabelled bigint, n_inserted bigint, text string"
    )
    return joined.mapInPandas(write, schema).withColumnRenamed("conv", conv_col)


def _ways(parts: list[dict]) -> list[dict]:
    """The states between the parts of one conversation on its cheapest repair."""
    size = len(STATES)
    cost = np.array([0] + [_INFINITE] * (size - 1))
    came = []
    for part in parts:
        through = cost[:, None] + np.reshape(part["costs"], (size, size))
        came.append(through.argmin(axis=0))
        cost = through.min(axis=0)
    state, out = int(cost.argmin()), []
    for part, before in zip(reversed(parts), reversed(came)):
        out.append({"part": part["part"], "piece": part["piece"], "enter": int(before[state]), "leave": state, "cost": int(cost.min()), "rows": len(parts)})
        state = int(before[state])
    return out[::-1]
