"""Finding benchmark questions in texts, also when their numbers or names were changed.

Numbers, units and names within a sentence become typed placeholders; what is
left is a template. Windows of template words are hashed and joined with those
of the benchmark; windows that are mostly slots say too little and are joined
on their actual words. Each passage that shares windows with an item is laid
beside it word by word, and where they agree the values in its slots are
compared: one value of the item must always have become the same value in the
passage. All of it is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.common import numbered, saved

# Private-use characters mark the slots; ordinary texts hold none.
NAME, NUMBER, UNIT = "\ue000", "\ue001", "\ue002"
SLOT = f"[{NAME}{NUMBER}{UNIT}]"

#: Windows of a benchmark that are sent to every task, some 50 MB; a larger benchmark is joined by shuffling.
MOST_BROADCAST = 1_000_000

#: Units of measure that may follow a number.
UNITS = ("km m cm mm mi ft kg g mg lb lbs oz l ml kmh mph h hr hrs min s sec ms hour hours minute minutes second seconds "
         "day days week weeks month months year years mile miles meter meters metre metres gram grams kilogram kilograms "
         "liter liters litre litres dollar dollars euro euros pound pounds cent cents percent degree degrees "
         "stunden minuten tage wochen monate jahre heures jours semaines mois ans horas minutos semanas meses").split()


def _marked(text: Column) -> Column:
    """The words of a text in lower case, a marker before each value of a slot."""
    out = F.regexp_replace(text, r"(\p{N})[.,:/](?=\p{N})", "$1")
    out = F.regexp_replace(out, r"([\p{Ll}\p{N},;] )(?=\p{Lu}\p{Ll})", f"$1{NAME}")
    out = F.regexp_replace(F.concat(F.lit(" "), F.lower(out), F.lit(" ")), rf"[^\p{{L}}\p{{M}}\p{{N}}{NAME}]+", " ")
    out = F.regexp_replace(out, r" (?=\p{N})", f" {NUMBER}")
    return F.regexp_replace(out, rf"({NUMBER}\p{{N}}+ )(?=(?:{'|'.join(UNITS)}) )", f"$1{UNIT}")


def _words(marked: Column) -> Column:
    return F.split(F.trim(marked), " ")


def _plain(marked: Column) -> Column:
    return F.translate(marked, NAME + NUMBER + UNIT, "")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _mostly_slots(template: Column, window: int) -> Column:
    return F.size(F.filter(template, lambda w: w.isin(NAME, NUMBER, UNIT))) > window // 2


def _starts(words: Column, window: int) -> Column:
    last = F.size(words) - window + 1
    return F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))


def _hashes(words: Column, window: int) -> Column:
    return F.transform(_starts(words, window), lambda i: F.xxhash64(F.slice(words, i, F.lit(window))))


def _windows(template: Column, words: Column, window: int) -> Column:
    """A hash of the template from each place on, or of the actual words where it is mostly slots."""

    def at(row: Column, i: Column) -> Column:
        return F.slice(row, i, F.lit(window))

    either = F.transform(_starts(template, window), lambda i: F.when(
        _mostly_slots(at(template, i), window), F.xxhash64(at(words, i))).otherwise(F.xxhash64(at(template, i))))
    return F.when(_mostly_slots(template, window), either).otherwise(_hashes(template, window))


def _with_templates(rows: DataFrame, *keep: str) -> DataFrame:
    """Add ``template`` and the actual ``words`` of the column ``marked``."""
    return rows.select(*keep, _words(F.regexp_replace("marked", f"({SLOT})[^ ]+", "$1")).alias("template"),
                       _words(_plain(F.col("marked"))).alias("words"))


def _places(window: int) -> Column:
    """An item's words with the type of their slot.

    Words that only stand in windows of mostly slots must be met literally, and
    count only if the item has no other windows.
    """
    open_windows = F.transform(_starts(F.col("template"), window), lambda i: ~_mostly_slots(F.slice("template", i, F.lit(window)), window))

    def place(is_open: Column) -> Column:
        def of(word: Column, i: Column) -> Column:
            first = F.greatest(i - window + 1, F.lit(0))
            loose = F.array_contains(F.slice(is_open, first + 1, i - first + 1), True)
            kind = F.element_at("template", i + 1)
            return F.struct(i.alias("at"), word.alias("word"), F.when(loose & kind.isin(NAME, NUMBER, UNIT), kind).otherwise("").alias("slot"),
                            (loose | ~F.array_contains(is_open, True)).alias("counts"))
        return F.transform("words", of)

    return _let(open_windows, place)


def _consistent(filled: Column) -> Column:
    return F.size(filled) == F.size(F.array_distinct(F.transform(filled, lambda p: p["word"])))


def _passage(pairs: Column, window: int) -> Column:
    """What of an item stands in a passage: ``pairs`` are its places with the word met at each."""
    size = F.size(pairs)
    breaks = F.concat(F.array(F.lit(-1)), F.filter(F.sequence(F.lit(0), size - 1), lambda i: ~F.get(pairs, i)["same"]), F.array(size))
    runs = _let(breaks, lambda b: F.zip_with(b, F.slice(b, F.lit(2), F.size(b)), lambda x, y: F.struct((x + 2).alias("start"), (y - x - 1).alias("length"))))
    runs = F.filter(runs, lambda r: r["length"] >= F.least(F.lit(window), F.col("item_size")))

    def summary(parts: Column) -> Column:
        met = F.flatten(parts)
        filled = F.array_distinct(F.transform(F.filter(met, lambda p: p["slot"] != ""), lambda p: F.struct(p["word"].alias("word"), p["value"].alias("value"))))
        literal = F.transform(parts, lambda part: F.size(F.filter(part, lambda p: p["word"] == p["value"])))
        covered = F.transform(F.filter(met, lambda p: p["counts"]), lambda p: p["at"])
        alike = F.transform(F.filter(pairs, lambda p: p["counts"] & (p["word"] == p["value"])), lambda p: p["at"])
        return F.struct((-F.size(covered)).alias("order"), F.size(F.filter(filled, lambda p: p["word"] != p["value"])).alias("n_changed"),
                        covered.alias("covered"), F.array_union(covered, alike).alias("alike"), filled.alias("filled"), F.array_max(literal).alias("literal"))

    return _let(F.transform(runs, lambda r: F.slice(pairs, r["start"], r["length"])), summary)


def _joined(passages: Column) -> Column:
    """The largest passage with all others whose slots are filled in agreement with it."""

    def add(state: Column, new: Column) -> Column:
        return _let(F.array_union(state["filled"], new["filled"]), lambda filled: F.when(
            _consistent(filled), F.struct(F.array_union(state["alike"], new["covered"]).alias("alike"), filled.alias("filled"))).otherwise(state))

    first = F.struct(passages[0]["alike"].alias("alike"), passages[0]["filled"].alias("filled"))
    return F.aggregate(F.slice(passages, F.lit(2), F.size(passages)), first, add)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 5, share: float = 0.8, excerpt: int = 13,
                      id_col: str = "doc_id", text: str = "text",
                      item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """Benchmark items found in documents, one row per document and item.

    An item is found where at least ``share`` of its words stand in passages
    whose slots were filled consistently, or where ``excerpt`` of its words
    stand literally in one unbroken run. A passage agrees with the item in at
    least ``window`` words in a row. Returns the two ids, ``n_windows`` found,
    the ``share`` of words found, ``n_slots`` and ``changed`` (whether any slot
    holds another value). Runs of mostly slots, such as sums and lists of names,
    and items of fewer than ``window`` words are found by their actual words
    only, so an item of one common word is found wherever that word stands. An
    item with a changed word is found from ``2 * window + 1`` words on. Null and
    empty texts and rows with null ids match nothing; rows that repeat an id
    count as one document or item. Other columns are ignored.
    """
    items = benchmark.select(F.col(item_col).alias("item"), _marked(F.coalesce(F.col(item_text), F.lit(""))).alias("marked"))
    items = items.where("item is not null and trim(marked) != ''").distinct().withColumn("key", F.xxhash64("item", "marked"))
    # Whether an item's first word counts as a name depends on what stands before it.
    named = items.withColumn("marked", F.regexp_replace("marked", rf"^ (?!{SLOT})", f" {NAME}"))
    both = _with_templates(items, "key").unionByName(_with_templates(named, "key").where(F.size("words") == window))
    whole = both.where(F.size("words") < window).select("key", F.lit(0).alias("item_at"), F.xxhash64("words").alias("hash"), F.lit(False).alias("open"))
    cut = both.select("key", "template", F.posexplode(_windows(F.col("template"), F.col("words"), window)).alias("item_at", "hash"))
    cut = cut.where((F.col("item_at") > 0) | (F.size("template") == window))
    cut = cut.select("key", "item_at", "hash", (~_mostly_slots(F.slice("template", F.col("item_at") + 1, F.lit(window)), window)).alias("open"))
    sought = saved(cut.unionByName(whole).groupBy("key", "hash").agg(F.min("item_at").alias("item_at"), F.max("open").alias("open")), "benchmark-windows")
    # A changed word breaks as many windows as a window has words.
    n_open = F.sum(F.col("open").cast("int"))
    least = sought.groupBy("key").agg(F.greatest(F.lit(1), F.least(F.ceil(n_open * share), n_open - window, F.lit(excerpt - window))).alias("least"))
    places = saved(_with_templates(items, "item", "key", "marked").select("item", "key", F.size("words").alias("item_size"), _places(window).alias("places")), "benchmark-words")
    lengths = sorted(r[0] for r in places.where(F.col("item_size") < window).select("item_size").distinct().collect())
    sought = sought.select("key", "hash", "item_at")
    if sought.count() <= MOST_BROADCAST:
        sought = F.broadcast(sought)

    texts = docs.select(F.col(id_col).alias("doc"), F.col(text).alias("text")).where("doc is not null")
    templates = _with_templates(texts.select("doc", _marked(F.coalesce("text", F.lit(""))).alias("marked")), "doc")
    windows = templates.select("doc", F.posexplode(_windows(F.col("template"), F.col("words"), window)).alias("at", "hash"))
    for n in lengths:
        windows = windows.unionByName(templates.select("doc", F.posexplode(_hashes(F.col("words"), n)).alias("at", "hash")))
    # Windows found at one distance between text and item belong to one passage.
    hits = windows.join(sought, "hash").groupBy("doc", "key").agg(
        F.size(F.collect_set("hash")).alias("n_windows"), F.collect_set(F.col("at") - F.col("item_at")).alias("shifts"))
    hits = saved(hits.join(least, "key").where("n_windows >= least").drop("least"), "benchmark-hits")

    found = texts.join(hits, "doc").join(places, "key")
    # The passage may begin before the text does, or end after it.
    beside = _let(_words(_marked(F.coalesce("text", F.lit("")))), lambda words: F.transform("shifts", lambda shift: F.struct(
        shift.alias("shift"), F.slice(words, F.greatest(shift, F.lit(0)) + 1, F.col("item_size") + F.least(shift, F.lit(0))).alias("words"))))
    found = found.select("doc", "item", "key", "n_windows", "item_size", "places", F.explode(beside).alias("passage"))

    def pair(place: Column, word: Column) -> Column:
        value = F.coalesce(_plain(word), F.lit(""))
        same = (place["word"] == value) | ((place["slot"] != "") & (place["slot"] == F.coalesce(F.substring(word, 1, 1), F.lit(""))))
        return F.struct(place["at"].alias("at"), place["word"].alias("word"), place["slot"].alias("slot"), place["counts"].alias("counts"),
                        value.alias("value"), same.alias("same"))

    pairs = F.zip_with(F.slice("places", F.greatest(-F.col("passage.shift"), F.lit(0)) + 1, F.col("item_size")), "passage.words", pair)
    n_counting = F.size(F.filter("places", lambda p: p["counts"]))
    found = found.select("doc", "item", "key", "n_windows", n_counting.alias("n_counting"), _let(pairs, lambda p: _passage(p, window)).alias("passage"))
    found = found.where((F.col("passage.literal") > 0) & _consistent(F.col("passage.filled")))
    found = found.groupBy("doc", "item", "key").agg(F.max("n_windows").alias("n_windows"), F.max("n_counting").alias("n_counting"),
                                                    F.max("passage.literal").alias("literal"), F.array_sort(F.collect_set("passage")).alias("passages"))
    found = found.select("doc", "item", "n_windows", "n_counting", "literal", _joined(F.col("passages")).alias("all"))
    found = found.withColumn("share", F.size("all.alike") / F.col("n_counting")).where((F.col("share") >= share) | (F.col("literal") >= excerpt))
    found = found.groupBy("doc", "item").agg(
        F.max("n_windows").cast("long").alias("n_windows"), F.max("share").alias("share"), F.max(F.size("all.filled")).alias("n_slots"),
        F.min(F.exists("all.filled", lambda p: p["word"] != p["value"])).alias("changed"))
    return found.withColumnsRenamed({"doc": id_col, "item": item_col})


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents in which no benchmark item was found; all their columns stay.

    Rows are told apart by a number of their own, so that ids may be null or repeated.
    """
    rows = numbered(docs, text)
    found = saved(benchmark_matches(rows, benchmark, id_col="row", **options).select("row").distinct(), "contaminated")
    return rows.join(found, "row", "left_anti").select("doc.*")
