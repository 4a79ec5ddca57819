"""Words that differ by one edit, grouped under their most frequent form.

A pair of words one edit apart agrees in the first or in the last half of the
shorter one, as the edit lies in one half only.  So words are put into tries twice,
read forwards and backwards, one trie for each half.  A frontier of states (word,
rest of the word, node, edits) starts at the node of its half and moves down the
tries level by level, by a join with a table of edges.  A trie stops branching where
few words are left below a node; there a state meets those words directly.  So the
work for a word depends on the alphabet, not on how many words begin alike.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fumewatch.session import stored

# A node with at most this many words below it has no edges.
LEAF_WORDS = 128

LETTERS = "A-Za-zÀ-ÿ"


def letter_runs(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """``doc_id`` and ``word`` for every run of Latin letters in the texts, A-Z lower-cased.

    Runs shorter than ``min_length`` are left out; null texts have none.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select("doc_id", F.explode(runs).alias("word")).select("doc_id", F.translate("word", upper, upper.lower()).alias("word"))


def _halves(word: Column, shorter: Column) -> Column:
    """The nodes where pairs with a shorter word of this length start, and what follows them."""
    first = F.floor(shorter / 2).cast("int")
    sides = [(">", word, first), ("<", F.reverse(word), shorter - first)]
    # The length keeps words apart that no single edit can join.
    return F.array(*(
        F.struct(F.concat(F.lit(side), shorter.cast("string"), F.lit(" "), F.substring(text, F.lit(1), n)).alias("node"),
                 F.substring(text, n + 1, F.length(text)).alias("rest"))
        for side, text, n in sides))


def _rest(text: Column) -> Column:
    return F.substring(text, F.lit(2), F.length(text))


def one_edit_pairs(words: DataFrame, leaf_words: int = LEAF_WORDS) -> DataFrame:
    """All pairs of ``words`` (``word``, ``n``) that one inserted, deleted or replaced
    character turns into each other: ``word``, ``near``, ``near_n``, each pair both ways."""
    length = F.length("word")
    frontier = words.select("word", "n", F.inline(_halves(F.col("word"), length))).withColumn("edits", F.lit(0))
    both = F.concat(_halves(F.col("word"), length), _halves(F.col("word"), length - 1))
    below = stored(words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.inline(both)))
    found = []
    while True:
        sizes = below.groupBy("node").agg(F.count(F.lit(1)).alias("below"))
        large = stored(sizes.where(F.col("below") > leaf_words).select("node"))
        branching = below.join(large, "node", "left_semi").where("rest != ''")
        # A word that ends at a branching node is met there as well.
        leaves = below.join(large, "node", "left_anti").union(below.join(large, "node", "left_semi").where("rest = ''"))
        leaves = leaves.withColumnRenamed("rest", "near_rest")
        apart = F.levenshtein("rest", "near_rest", 1)
        # Two words of one length meet from both sides; one of them is enough.
        once = (F.length("near") > F.length("word")) | (F.col("near") > F.col("word"))
        met = frontier.join(leaves, (frontier.node == leaves.node) & (apart >= 0) & (apart + F.col("edits") == 1) & once)
        found.append(stored(met.select("word", "n", "near", "near_n")))
        if large.isEmpty():
            break
        letter = F.substring("rest", 1, 1)
        child = F.concat("node", letter)
        edges = branching.select("node", letter.alias("letter"), child.alias("child")).distinct()
        frontier = stored(_advance(frontier.join(large, "node", "left_semi"), edges))
        below = stored(branching.select("near", "near_n", child.alias("node"), _rest(F.col("rest")).alias("rest")))
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    pairs = pairs.distinct()
    return pairs.select("word", "near", "near_n").union(pairs.select("near", "word", "n"))


def _advance(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Every state moved along the edges of its node.

    An edge with the next letter is followed without an edit.  Another one costs an
    edit, as a replaced letter or as one that only the other word has.
    """
    same = F.substring("rest", 1, 1) == F.col("letter")
    state = lambda rest, edits: F.struct(rest.alias("rest"), edits.alias("edits"))
    after, one = _rest(F.col("rest")), F.lit(1)
    replaced, inserted = state(after, one), state(F.col("rest"), one)
    moves = (F.when(same, F.array(state(after, F.col("edits"))))
             .when(F.col("rest") == "", F.array(inserted)).otherwise(F.array(replaced, inserted)))
    moved = frontier.join(edges, "node").where(same | (F.col("edits") == 0))
    return moved.select("word", "n", F.col("child").alias("node"), F.inline(moves))


def spelling_variants(occurrences: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """The usual form of every word, from a table with one ``word`` per occurrence.

    Considers words of at least ``min_length`` characters and ``min_count``
    occurrences ``n``.  A word's ``form`` is the most frequent word one edit away
    (ties: the first in code-point order) if that is at least ``ratio`` times as
    frequent, else null.  ``root`` follows forms to the last one.  Also returns
    ``n_near``, the number of words one edit away, and ``form_n``.  Null words are
    ignored.
    """
    words = occurrences.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = stored(words.where(F.col("n") >= min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = one_edit_pairs(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = F.col("best.order") * -1 >= F.col("n") * ratio
    forms = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.order")).alias("form_n")))
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    # Each step up a chain is ratio times as frequent; every round doubles the steps taken.
    most = forms.agg(F.max("n")).first()[0] or 1
    steps = math.ceil(math.log(most, ratio)) + 1 if ratio > 1 else most
    for _ in range(math.ceil(math.log2(steps + 1))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root")))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
