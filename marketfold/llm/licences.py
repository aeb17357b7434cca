"""Licence notices in texts, found through an index of their rarest words.

Notices are indexed by the words that the fewest documents use, with their place in the
notice. Where a text has such a word, the notice's start follows from the two places; the
candidate stays if the notice's other rare words stand at their own distance from that start,
and if its key phrases are there. Everything runs in Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.llm import tables

#: Phrases that make a label wherever their words follow each other.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
#: Label, notice and the key phrases that it must have.
NOTICES = (
    ("apache-2.0", "licensed under the apache license version 2 0", ("apache license", "version 2")),
    ("mit", "released under the mit license", ("mit license",)),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", ("hereby granted", "free of charge")),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", ("without fee", "hereby granted")),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", ("source and binary forms", "are permitted")),
    ("gpl-3.0", "licensed under the gnu general public license version 3", ("general public license", "version 3")),
    ("gpl-2.0", "licensed under the gnu general public license version 2", ("general public license", "version 2")),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license", ("general public license",)),
    ("lgpl", "under the terms of the gnu lesser general public license", ("lesser general public license",)),
    ("agpl", "under the terms of the gnu affero general public license", ("affero general public license",)),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
    ("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    ("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", ("creative commons attribution",)),
    ("unlicense", "this is free and unencumbered software released into the public domain", ("public domain",)),
)
#: Rare words that a notice is indexed by, how many must agree on its start, and how many words a key phrase may have moved.
RARE, AGREE, MOVED = 3, 2, 3
#: What separates words: all of ASCII but letters and digits. The others and characters beyond ASCII make words.
SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalnum())
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Bits of a candidate's number that tell its template; the others tell its start.
_TEMPLATE_BITS = 10


def words(text: Column) -> Column:
    """The words of a text, letters A-Z made small. Null counts as empty."""
    spaced = F.translate(F.coalesce(text, F.lit("")), _CAPITALS + SEPARATORS, _CAPITALS.lower() + " " * len(SEPARATORS))
    return F.array_remove(F.split(spaced, " +"), "")


def _bound(value: Column, function: Callable[[Column], Column]) -> Column:
    """function of value, which is computed only once however often function uses it."""
    return F.get(F.transform(F.array(value), function), F.lit(0))


def document_counts(docs: DataFrame, vocabulary: set[str], text: str = "text") -> dict[str, int]:
    """In how many documents each word of a small vocabulary stands."""
    used = F.array_intersect(words(F.col(text)), F.array(*map(F.lit, sorted(vocabulary))))
    return {row["word"]: row["count"] for row in docs.select(F.explode(used).alias("word")).groupBy("word").count().collect()}


class Index:
    """Templates and the postings of their rarest words."""

    def __init__(self, counts: dict[str, int]):
        self.templates: list[dict] = []
        self.postings: dict[str, list[tuple[int, int]]] = {}
        for label, notice, keys, exact in [(label, phrase, (phrase,), True) for label, phrase in PHRASES.items()] + [(*n, False) for n in NOTICES]:
            split = notice.split(" ")
            rarest = sorted(set(split), key=lambda w: (counts.get(w, 0), w))[: 1 if exact else RARE]
            for word in rarest:
                self.postings.setdefault(word, []).append((len(self.templates), split.index(word)))
            self.templates.append({
                "label": label, "exact": exact, "words": split, "rare": [(w, split.index(w)) for w in rarest],
                "keys": [(k, notice[: notice.index(k)].count(" "), k.count(" ") + 1) for k in keys],
            })

    def _template(self, number: Column) -> Column:
        """The template of this number as a struct; a constant of the plan."""
        pairs = lambda items, *names: F.array(*[F.struct(*[F.lit(v).alias(n) for v, n in zip(item, names)]) for item in items])
        return F.get(F.array(*[
            F.struct(
                F.lit(t["label"]).alias("label"), F.lit(t["exact"]).alias("exact"), F.array(*map(F.lit, t["words"])).alias("words"),
                pairs(t["rare"], "word", "place").alias("rare"), pairs(t["keys"], "phrase", "place", "size").alias("keys"),
            ) for t in self.templates
        ]), number)

    def found(self, text_words: Column) -> Column:
        """Templates in a text: label, exact, start (word number) and the share of the template's words in place."""
        postings = F.create_map(*[x for word, at in self.postings.items() for x in (F.lit(word), F.array(*[F.struct(F.lit(t).alias("template"), F.lit(p).alias("place")) for t, p in at]))])
        places = F.array_compact(F.transform(text_words, lambda w, i: F.when(w.isin(*self.postings), i)))
        number = lambda at, p: F.when(at >= p["place"], F.shiftleft((at - p["place"]).cast("long"), _TEMPLATE_BITS) + p["template"])
        candidates = F.flatten(F.transform(places, lambda at: F.transform(F.element_at(postings, F.get(text_words, at)), lambda p: number(at, p))))

        def check(candidate: Column) -> Column:
            start = F.shiftright(candidate, _TEMPLATE_BITS).cast("int")

            def checked(t: Column) -> Column:
                agree = F.size(F.filter(t["rare"], lambda r: F.get(text_words, start + r["place"]) == r["word"]))
                moved = F.when(t["exact"], 0).otherwise(MOVED)
                around = lambda k: F.slice(text_words, F.greatest(start + k["place"] - moved, F.lit(0)) + 1, k["size"] + 2 * moved)
                keys = F.forall(t["keys"], lambda k: F.contains(F.concat(F.lit(" "), F.array_join(around(k), " "), F.lit(" ")), F.concat(F.lit(" "), k["phrase"], F.lit(" "))))
                in_place = F.size(F.filter(F.transform(t["words"], lambda w, i: F.get(text_words, start + i) == w), lambda same: same))
                return F.when((agree >= F.least(F.size(t["rare"]), F.lit(AGREE))) & keys, F.struct(t["label"].alias("label"), t["exact"].alias("exact"), start.alias("start"), (in_place / F.size(t["words"])).alias("share")))

            return _bound(self._template(candidate.bitwiseAND((1 << _TEMPLATE_BITS) - 1).cast("int")), checked)

        return F.array_compact(F.transform(F.array_distinct(F.array_compact(candidates)), check))


def scan_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs with the licence phrases and notices of each text.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell where the exact phrases
    stand, ``labels`` has those of notices too and ``score`` is the best share of a template's
    words that stand in place. Null and empty texts have no words. Texts of any length take
    time in proportion to it. Columns that clash with the new ones are replaced.
    """
    index = Index(document_counts(docs, {w for _, notice, _ in NOTICES for w in notice.split(" ")} | {w for p in PHRASES.values() for w in p.split(" ")}, text))
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda f: f["label"]))), ",")

    def result(text_words: Column) -> Column:
        def summed(found: Column) -> Column:
            exact = F.filter(found, lambda f: f["exact"])
            starts = F.transform(exact, lambda f: f["start"].cast("long"))
            return F.struct(
                F.size(text_words).cast("long").alias("n_words"), F.size(exact).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                labels(exact).alias("base_labels"), labels(found).alias("labels"), F.coalesce(F.array_max(F.transform(found, lambda f: f["share"])), F.lit(0.0)).alias("score"),
            )

        return _bound(index.found(text_words), summed)

    added = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    kept = [f"`{c}`" for c in docs.columns if c.lower() not in added]
    return docs.select(*kept, F.inline(F.transform(F.array(words(F.col(text))), result)))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return scan_licences(tables.read(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
