r"""Formatting conversations into training windows with a token budget.

A turn is written ``<turn>role<turn:text>text</turn>``.  Inside roles and texts a
backslash is doubled and one is put after the ``<`` of anything that looks like a
turn mark, so the marks stand only where the template put them and every text can
be read back exactly.

Prefix sums of the turns' tokens cut a conversation into spans of whole turns.
Each window opens with the conversation's system turn and up to
``HISTORY_TURNS`` short turns from before the span, all of them outside the loss:
every assistant text is a target in exactly one window.

Long conversations are cut into blocks of turns, so no task holds a whole one.  The last turns of a
block are history for the first spans of the next, just as inside a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 8192
HISTORY_TURNS = 2
#: Turns of a conversation that are numbered together; only a span's end depends on it.
BLOCK_TURNS = 1000
OPEN, TEXT, CLOSE = "<turn>", "<turn:text>", "</turn>"


def escape(text: Column) -> Column:
    doubled = F.regexp_replace(text, r"\\", r"\\\\")
    return F.regexp_replace(doubled, "<(?=/?turn)", r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_windows(turns: DataFrame, budget: int = BUDGET, tokens: Column | None = None) -> DataFrame:
    """``conv_id, span, n_repeated, formatted, loss`` with one row per window.

    ``turns`` holds ``conv_id, turn, role, text``.  Turns follow each other by ``turn``,
    then role and text; repeated rows stay.  Null roles and texts count as empty, a null
    ``turn`` comes first.  ``span`` orders a conversation's windows, and the first
    ``n_repeated`` turns of a window are copies from earlier ones.  ``loss`` lists start
    and length, in code points of ``formatted``, of the assistant texts to learn.

    ``tokens`` is a column of ``turns`` with the tokens of each formatted turn.  By default every byte counts
    as one, as no tokenizer gives more, so the budget holds for all of them.  A window keeps to the budget
    unless its system turn takes over an eighth of it or a single turn over three eighths; such a turn stays
    whole in a span of its own.
    """
    width = max(1, 3 * budget // 8)
    role, text = (escape(F.coalesce(F.col(c), F.lit(""))) for c in ("role", "text"))
    head = F.concat(F.lit(OPEN), role, F.lit(TEXT))
    rows = turns.select(
        "conv_id", F.floor(F.col("turn") / BLOCK_TURNS).alias("block"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.concat(head, text, F.lit(CLOSE)).alias("formatted"),
        F.length(head).alias("head"), F.length(text).alias("size"),
        (F.octet_length(F.concat(head, text, F.lit(CLOSE))) if tokens is None else tokens).alias("tokens"))

    in_order = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "formatted")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    long = (F.col("tokens") > width).cast("int")
    sums = rows.select("*", F.row_number().over(in_order).alias("at"), long.alias("long"),
                       F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"),
                       F.coalesce(F.sum(long).over(earlier), F.lit(0)).alias("long_before"))
    spans = sums.withColumn("span", F.struct("block", (2 * F.col("long_before") + F.col("long")).alias("part"),
                                             F.floor(F.col("before") / width).alias("step")))

    # The spans that follow the last turns of each block begin in the next blocks.
    first = spans.filter(F.col("at") <= HISTORY_TURNS).groupBy("conv_id", "block").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("at", "span"))), lambda s: s["span"]).alias("spans"))
    by_block = Window.partitionBy("conv_id").orderBy("block")
    beyond = F.flatten(F.filter(F.array(*(F.lead("spans", k).over(by_block) for k in range(1, HISTORY_TURNS + 1))),
                                lambda s: s.isNotNull()))
    beyond = first.select(F.col("conv_id").alias("_conv"), F.col("block").alias("_block"), beyond.alias("beyond"))
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & F.col("block").eqNullSafe(F.col("_block"))
    here = F.filter(F.array(*(F.lead("span", k).over(in_order) for k in range(1, HISTORY_TURNS + 1))), lambda s: s.isNotNull())
    coming = F.slice(F.concat("here", "beyond"), 1, HISTORY_TURNS)
    short = F.col("tokens") <= budget // (8 * HISTORY_TURNS)
    later = F.when(short, F.array_distinct(F.filter(coming, lambda s: s != F.col("span"))))
    placed = spans.withColumn("here", here).join(beyond, same).withColumn("later", F.coalesce(later, F.array()))
    place = F.struct("block", "at").alias("place")
    own = placed.select("*", place, F.explode(F.concat(F.array("span"), "later")).alias("window"))
    own = own.withColumn("repeated", F.col("window") != F.col("span"))

    # The first system turn opens every window that doesn't hold it already.
    turn_columns = ["role", "formatted", "head", "size"]
    system = (spans.filter("role = 'system'").groupBy("conv_id")
              .agg(F.min(F.struct(place, "span", *turn_columns)).alias("system")))
    windows = spans.select("conv_id", F.col("span").alias("window")).distinct()
    opening = windows.join(system, windows["conv_id"].eqNullSafe(system["conv_id"])).drop(system["conv_id"])
    opening = opening.filter(F.col("window") != F.col("system.span")).select(
        "conv_id", "window", F.lit(True).alias("repeated"), F.col("system.place").alias("place"),
        *(F.col(f"system.{c}").alias(c) for c in turn_columns))
    # A system turn may also be repeated as history; it is then needed once.
    pieces = own.select(opening.columns).unionByName(opening)
    key = ["conv_id", "window"]
    once = F.row_number().over(Window.partitionBy(*key, "place", "repeated").orderBy("formatted"))
    pieces = pieces.withColumn("copy", once).filter("copy = 1")

    in_window = Window.partitionBy(*key).orderBy(F.desc("repeated"), "place")
    starts = F.coalesce(F.sum(F.length("formatted")).over(in_window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    target = (F.col("role") == "assistant") & ~F.col("repeated")
    rank = F.row_number().over(in_window).alias("rank")
    parts = pieces.select(*key, "repeated", F.struct(rank, "formatted", F.when(target, F.struct(
        (starts + F.col("head")).cast("bigint").alias("start"), F.col("size").cast("bigint").alias("length"))).alias("loss")).alias("part"))
    gathered = parts.groupBy(key).agg(F.array_sort(F.collect_list("part")).alias("parts"),
                                      F.count_if("repeated").alias("n_repeated"))
    return gathered.select("conv_id", F.col("window").alias("span"), "n_repeated",
                           F.array_join("parts.formatted", "").alias("formatted"),
                           F.filter("parts.loss", lambda x: x.isNotNull()).alias("loss"))


def read_turns(windows: DataFrame) -> DataFrame:
    """Add ``turns`` (role and text of a window's own turns) and ``targets`` (its loss texts), as they were given."""
    marked = F.filter(F.split("formatted", CLOSE), lambda t: t != "")
    new = F.slice(marked, F.col("n_repeated").cast("int") + 1, F.size(marked))
    whole = F.transform(new, lambda t: F.struct(
        unescape(F.substring_index(F.substr(t, F.lit(len(OPEN) + 1)), TEXT, 1)).alias("role"),
        unescape(F.substring_index(t, TEXT, -1)).alias("text")))
    learnt = F.transform("loss", lambda s: unescape(F.substr("formatted", s["start"].cast("int") + 1, s["length"].cast("int"))))
    return windows.withColumn("turns", whole).withColumn("targets", learnt)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and read the windows back: counts and digests per conversation."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = read_turns(format_windows(turns)).select(
        "conv_id", F.size("turns").alias("n"), F.length("formatted").alias("chars"),
        F.struct("span", lines.alias("lines"), F.array_join("targets", "").alias("loss")).alias("part"))
    whole = read.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.array_sort(F.collect_list("part")).alias("parts"),
                                        F.sum("chars").alias("formatted_chars"))
    loss = F.array_join("parts.loss", "")
    return whole.select("conv_id", "n_turns", F.sha2(F.array_join("parts.lines", ""), 256).alias("turns_sha256"),
                        F.length(loss).cast("bigint").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                        "formatted_chars")
