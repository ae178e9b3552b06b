"""Group the words of a corpus with their more frequent spellings.

Two words are near if one edit turns one into the other: one character inserted, deleted
or replaced.  All words form a trie, stored as a table of edges; an edge holds the
characters up to the next branch.  A frontier of states (word, position, node, edits)
starts at the root and is joined with the edges level by level, spending at most one edit.
States that reach the end of another word are its neighbours.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.sizing import broadcast_if_small
from .tables import keep

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = r"[A-Za-zÀ-ÿ]+"

ANY, END = "*", "$"
"""Keys of an edge in the table: any character, or the end of the word."""

EDGE_LIMIT = 500_000
"""Edge tables above this many rows are joined by shuffle instead of broadcast."""


def corpus_words(documents: DataFrame, drop_every: int, min_length: int, min_count: int) -> DataFrame:
    """word and n (its occurrences) of the frequent words of all documents."""
    salt = F.concat(F.col("doc_id").cast("string"), F.lit(":")).alias("salt")
    runs = documents.select(salt, F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
    # Most runs are in lower case already, which is quicker to see than to translate.
    word = F.when(F.lower("run") == F.col("run"), F.col("run")).otherwise(F.translate("run", UPPER, LOWER))
    words = runs.select("salt", word.alias("word"))
    if drop_every:
        code = F.crc32(F.concat("salt", "word"))
        place = (F.col("code") % F.length("word")).cast("int")
        before = F.substring(F.col("word"), F.lit(1), place)
        after = F.substring(F.col("word"), place + 2, F.length("word"))
        shorter = F.when(F.col("code") % drop_every == 0, F.concat(before, after))
        words = words.withColumn("code", code).select(F.coalesce(shorter, "word").alias("word"))
    return (
        words.where(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_count)
    )


def trie_edges(words: DataFrame) -> DataFrame:
    """node, child, label, first (of the label) and word for every edge of the words' trie.

    Nodes are the prefixes after which words go on differently, by their hash, and the
    empty one.  An edge to a leaf has no child but the word that ends there.
    """
    prefix = lambda end: F.xxhash64(F.substring(F.col("word"), F.lit(1), end))
    follower = F.substring(F.col("word"), F.col("depth") + 1, F.lit(1))
    steps = words.select("word", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("depth"))
    branches = (
        steps.select(prefix(F.col("depth")).alias("node"), "depth", follower.alias("next"))
        .groupBy("node")
        .agg((F.min("next") != F.max("next")).alias("parts"), F.min("depth").alias("depth"))
        .where("parts or depth = 0")
        .select("node")
    )
    on_path = (
        steps.select(F.xxhash64("word").alias("id"), "depth", prefix(F.col("depth")).alias("node"))
        .join(broadcast_if_small(branches, EDGE_LIMIT), "node", "left_semi")
        .groupBy("id")
        .agg(F.sort_array(F.collect_list("depth")).alias("depths"))
    )
    stops = (
        words.withColumn("id", F.xxhash64("word"))
        .join(on_path, "id")
        .select("word", F.posexplode("depths").alias("at", "depth"), F.col("depths"))
        .select("word", "depth", F.try_element_at("depths", F.col("at") + 2).alias("end"))
    )
    leaf = F.col("end").isNull()
    label = F.substring(F.col("word"), F.col("depth") + 1, F.coalesce("end", F.length("word")) - F.col("depth"))
    edges = stops.select(
        prefix(F.col("depth")).alias("node"),
        F.when(~leaf, prefix(F.col("end"))).alias("child"),
        label.alias("label"),
        F.when(leaf, F.col("word")).alias("leaf"),
    ).distinct()
    return keep(edges.withColumn("first", F.when(F.col("label") == "", END).otherwise(F.substring("label", 1, 1))), "trie-edges")


def near_words(words: DataFrame) -> DataFrame:
    """word and other for all ordered pairs of ``words`` that are one edit apart.

    Of each pair only one word searches: the longer one, or of two equally long ones the
    first in code-point order.
    """
    edges = trie_edges(words)
    ahead = edges.groupBy(F.col("node").alias("child")).agg(F.concat_ws("", F.collect_set("first")).alias("ahead"))
    # An exact state may take any edge, an edited one only that of its next character.
    lookup = keep(
        edges.join(broadcast_if_small(ahead, EDGE_LIMIT), "child", "left").select(
            "node", F.explode(F.array(F.lit(ANY), "first")).alias("key"), "child", "label", "leaf", "ahead"
        ),
        "trie-edges",
    )
    root = F.xxhash64(F.lit(""))
    size = F.length("label")
    rest = lambda length: F.substring(F.col("word"), F.col("position") + 1, length)
    next_key = lambda end: F.when(end >= F.length("word"), END).otherwise(F.substring(F.col("word"), end + 1, F.lit(1)))

    def edited(part: Column) -> Column:
        """Whether one edit of the searching word's ``part`` gives the label."""
        forward = (F.length(part) > size) | (part < F.col("label"))
        return forward & (F.levenshtein(part, "label", 1) == 1)

    def move(extra: int, edit: bool) -> Column:
        """The state past an edge, if the word's next characters fit its label."""
        end = F.col("position") + size + extra
        part = rest(size + extra)
        fits = (F.col("edits") == 0) & edited(part) if edit else part == F.col("label")
        edits = F.lit(1) if edit else F.col("edits")
        goes_on = (edits == 0) | (F.instr("ahead", next_key(end)) > 0)
        state = F.struct(end.alias("position"), F.col("child").alias("node"), edits.alias("edits"), F.lit(None).cast("string").alias("other"))
        return F.when((end <= F.length("word")) & fits & goes_on, state)

    tail = rest(F.length("word"))
    ends = F.when(F.col("edits") == 1, tail == F.col("label")).otherwise((F.length(tail) >= size) & edited(tail))
    nowhere = [F.lit(None).cast(t).alias(c) for c, t in (("position", "int"), ("node", "long"), ("edits", "int"))]
    arrival = F.when(ends, F.struct(*nowhere, F.col("leaf").alias("other")))
    onward = F.array(move(0, False), move(0, True), move(1, True))
    moves = F.when(F.col("leaf").isNotNull(), F.array(arrival)).otherwise(onward)

    # The words are few bytes but much work: spread them over all tasks.
    tasks = 4 * words.sparkSession.sparkContext.defaultParallelism
    start = words.repartition(tasks, "word").select("word", F.lit(0).alias("position"), root.alias("node"), F.lit(0).alias("edits"))
    frontier = keep(start, "trie-frontier")
    # The root has at most one edge for each letter, so these always fit a broadcast.
    open_edges = F.broadcast(lookup.where(F.col("node") == root))
    found = []
    while True:
        key = F.when(F.col("edits") == 0, ANY).otherwise(next_key(F.col("position")))
        reached = frontier.withColumn("key", key).join(open_edges, ["node", "key"]).select("word", F.explode(moves).alias("to"))
        level = keep(reached.where("to is not null").select("word", "to.*"), "trie-frontier")
        found.append(level.where("other is not null").select("word", "other"))
        frontier = level.where("other is null").drop("other")
        if frontier.isEmpty():
            pairs = reduce(DataFrame.unionByName, found)
            turned = pairs.select(F.col("other").alias("word"), F.col("word").alias("other"))
            return pairs.unionByName(turned).distinct()
        open_edges = broadcast_if_small(lookup, EDGE_LIMIT)


def _last_forms(forms: DataFrame) -> DataFrame:
    """word and root: the end of each word's chain of forms, found by doubling the steps."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = broadcast_if_small(roots.select(F.col("word").alias("root"), F.col("root").alias("further")), EDGE_LIMIT)
        step = keep(roots.join(further, "root", "left"), "word-forms")
        roots = step.select("word", F.coalesce("further", "root").alias("root"))
        if step.where("further is not null").isEmpty():
            return roots


def spelling_variants(documents: DataFrame, min_length: int = 5, min_count: int = 3, drop_every: int = 97) -> DataFrame:
    """Every frequent word of the corpus, with its usual spelling.

    Words are runs of Latin letters, with A-Z lower-cased; those of at least ``min_length``
    characters and ``min_count`` occurrences count.  In one of ``drop_every`` pairs of
    document and word, chosen by their hash, the word first loses a character: made-up
    typing errors by which the grouping can be judged (0: none).  Returns word, form (its
    most frequent near word, the first in code-point order among equals, if at least twice
    as frequent as the word; else NULL), root (where the forms lead to, or the word
    itself), n (occurrences), n_near (near words) and form_n.  Missing and empty texts
    have no words; repeated documents count as often as they occur.
    """
    words = keep(corpus_words(documents, drop_every, min_length, min_count), "corpus-words")
    counts = broadcast_if_small(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), EDGE_LIMIT)
    best = (
        near_words(words)
        .join(counts, "other")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("best"))
    )
    usual = -F.col("best.n") >= 2 * F.col("n")
    rated = keep(
        words.join(best, "word", "left").select(
            "word",
            F.when(usual, F.col("best.other")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, -F.col("best.n")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = broadcast_if_small(_last_forms(rated.where("form is not null")), EDGE_LIMIT)
    return rated.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
