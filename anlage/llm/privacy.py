"""Personal data: identifiers by their form, and words that give them away.

Emails, IP addresses, card and phone numbers are found by patterns and checks.
A word can reveal such an identifier too, say a user name that stands beside an
address in one text and alone in others. Each word of a text is judged with the
nearest identifiers of every kind before and after it, however far they are. How
much it reveals is estimated from the whole corpus, as the pointwise mutual
information of the word and the identifier, relative to the information that the
identifier itself carries: 1 means that every text with the word also has the
identifier. Words above ``DISCLOSURE`` are removed wherever they stand.

All work is done by Spark's own functions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anlage.llm.names import free_names
from anlage.operators.keys import stage_table

DISCLOSURE = 0.9
#: Least number of different texts that must hold both a word and an identifier.
SUPPORT = 3
#: Items, and characters, that are handled together, so that the cost of a text
#: with many matches grows with their number and not with its square.
BLOCK = 128
CHUNK = 4096
#: Texts are looked up in 2 ** KEY_BITS bits, at most 262,144 rows, before they are shuffled.
KEY_BITS = 24

# The patterns take whole runs at once and begin only where a run begins or the
# last match ended, so long runs of digits or letters cost linear time.
_LOCAL = "A-Za-z0-9._%+-"
EMAIL = rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone", "term")


def _once(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _before_each(items: Column, step) -> Column:
    """For each item the number that ``step(number, item)`` has made of those
    before it, beginning with 0. Results are gathered by blocks, as every
    addition to an array copies it."""
    none = F.expr("cast(array() as array<bigint>)")

    def add_item(acc: Column, item: Column) -> Column:
        return F.struct(step(acc["now"], item).alias("now"), F.concat(acc["out"], F.array(acc["now"])).alias("out"))

    def add_block(acc: Column, block: Column) -> Column:
        return F.aggregate(
            block,
            F.struct(acc["now"].alias("now"), none.alias("out")),
            add_item,
            lambda done: F.struct(done["now"].alias("now"), F.concat(acc["out"], F.array(done["out"])).alias("out")),
        )

    start = F.struct(F.lit(0).cast("long").alias("now"), F.expr("cast(array() as array<array<bigint>>)").alias("out"))
    starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(BLOCK))
    blocks = F.transform(starts, lambda at: F.slice(items, at, F.lit(BLOCK)))
    return F.aggregate(blocks, start, add_block, lambda acc: F.flatten(acc["out"]))


def _chunks(text: Column) -> Column:
    """``text`` in parts of ``CHUNK`` characters, for ``_piece``."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))


def _piece(chunks: Column, begin: Column, end: Column) -> Column:
    """The characters from ``begin`` up to ``end``, read from their chunks only."""
    first = F.floor(begin / CHUNK)
    part = F.array_join(F.slice(chunks, (first + 1).cast("int"), (F.floor(end / CHUNK) - first + 1).cast("int")), "")
    return F.when(end > begin, F.substring(part, (begin - first * CHUNK + 1).cast("int"), (end - begin).cast("int"))).otherwise("")


def _matches(text: Column, pattern: str | Column) -> Column:
    """begin, end (characters from 0, end exclusive) and value of all matches.

    The text between the matches gives their places.
    """
    gaps = F.transform(F.split(text, pattern, -1), lambda x: F.length(x).cast("long"))

    def with_gaps(found: Column) -> Column:
        return F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda value, gap: F.struct(gap.alias("gap"), value.alias("value")))

    def place(item: Column, at: Column) -> Column:
        begin = at + item["gap"]
        return F.struct(begin.alias("begin"), (begin + F.length(item["value"])).alias("end"), item["value"].alias("value"))

    def places(items: Column) -> Column:
        return F.zip_with(items, _before_each(items, lambda at, item: at + item["gap"] + F.length(item["value"])), place)

    return _once(_once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), with_gaps), places)


def _small_parts(span: Column) -> Column:
    parts = F.transform(F.split(span["value"], r"\."), lambda x: F.regexp_replace(x, "^0+(?=[0-9])", ""))
    return F.forall(parts, lambda x: (F.length(x) <= 3) & (x.try_cast("int") <= 255))


def _luhn(span: Column) -> Column:
    digits = F.reverse(F.regexp_replace(span["value"], "[ -]", ""))
    size = F.length(digits)

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, place + 1, F.lit(1)).cast("int") * (place % 2 + 1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(0), F.least(size, F.lit(19)) - 1), F.lit(0), add)
    return size.between(12, 19) & (total % 10 == 0)


def _phone_digits(span: Column) -> Column:
    return F.length(F.regexp_replace(span["value"], "[^0-9]", "")).between(9, 15)


def _identifiers(text: Column) -> Column:
    """All identifiers of a text, by begin, then in the order of ``KINDS``."""

    def of(kind: int, possible: Column, pattern: str, check=None) -> Column:
        spans = _matches(text, pattern)
        spans = F.filter(spans, check) if check else spans
        spans = F.transform(
            spans, lambda s: F.struct(s["begin"].alias("begin"), F.lit(kind).alias("kind"), s["end"].alias("end"), s["value"].alias("value"))
        )
        return F.when(possible, spans).otherwise(F.expr("cast(array() as array<struct<begin:bigint,kind:int,end:bigint,value:string>>)"))

    return F.array_sort(
        F.concat(
            of(0, text.contains("@"), EMAIL),
            of(1, text.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"), IP, _small_parts),
            of(2, text.rlike(r"[0-9](?:[ -]?[0-9]){11}"), CARD, _luhn),
            of(3, text.contains("+"), PHONE, _phone_digits),
        )
    )


def personal_data(docs: DataFrame) -> DataFrame:
    """Where each row of ``docs`` (``doc_id``, ``text``) holds personal data.

    Returns doc_id, text_key (xxhash64 of the text) and ``spans``, an array of
    begin, kind (its place in ``KINDS``), end and value, sorted. Places are code
    points from 0, ends exclusive. Null and empty texts have no spans. Repeated
    rows are returned as often as they come.
    """
    docs, text = docs.select("doc_id", "text"), F.coalesce(F.col("text"), F.lit(""))
    found = docs.select("doc_id", text.alias("text")).select(
        "doc_id", F.xxhash64("text").alias("text_key"), _identifiers(F.col("text")).alias("spans"), "text"
    )
    # texts with identifiers are kept to read the words around these
    rows = stage_table(found.withColumn("text", F.when(F.size("spans") > 0, F.col("text"))), "identifiers")
    telling = stage_table(_telling_words(docs.select("doc_id", text.alias("text")), rows), "telling-words")

    # the forms in which telling words stand in a text make a pattern for their places
    at = docs["doc_id"].eqNullSafe(telling["_id"]) & (F.xxhash64(text) == telling["_key"])
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join("forms", "|"), F.lit(r")(?!\p{L})"))
    terms = _possible(docs, F.xxhash64(text), telling.select("_key")).join(telling, at).select("_id", "_key", "text", pattern.alias("pattern")).dropDuplicates(["_id", "_key"])
    terms = terms.select("_id", "_key", _matches(F.col("text"), F.col("pattern")).alias("terms"))
    at = rows["doc_id"].eqNullSafe(terms["_id"]) & (rows["text_key"] == terms["_key"])
    every = F.when(F.col("terms").isNull(), F.col("spans")).otherwise(_with_terms(F.col("spans"), F.col("terms")))
    return rows.join(terms, at, "left").select("doc_id", "text_key", every.alias("spans"))


def _possible(texts: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``key`` may be in the one column of ``keys``:
    all that are, and few others as long as the bits are mostly unset. It spares a
    join the shuffle of whole texts that have no partner."""
    spot = F.shiftrightunsigned(F.col(keys.columns[0]), 64 - KEY_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (spot % 64).cast("int"))
    bits = keys.groupBy(F.shiftright(spot, 6).alias("_spots")).agg(F.bit_or(bit).alias("_bits"))
    spot = F.shiftrightunsigned(key, 64 - KEY_BITS)
    found = texts.join(F.broadcast(bits), F.shiftright(spot, 6) == F.col("_spots"))
    return found.where(F.getbit("_bits", (spot % 64).cast("int")) == 1).select(*(texts[c] for c in texts.columns))


def _with_terms(spans: Column, terms: Column) -> Column:
    """``spans`` and those of ``terms`` that overlap none of them, sorted."""
    terms = F.transform(terms, lambda w: F.struct(w["begin"].alias("begin"), F.lit(4).alias("kind"), w["end"].alias("end"), w["value"].alias("value")))

    def apart(every: Column) -> Column:
        reached = _before_each(every, lambda at, s: F.when(s["kind"] < 4, F.greatest(at, s["end"])).otherwise(at))
        following = F.slice(every, F.lit(2), F.size(every))
        marked = F.arrays_zip(every.alias("span"), reached.alias("reached"), following.alias("next"))
        free = lambda x: (x["reached"] <= x["span"]["begin"]) & F.coalesce((x["next"]["kind"] == 4) | (x["next"]["begin"] >= x["span"]["end"]), F.lit(True))
        return F.transform(F.filter(marked, lambda x: (x["span"]["kind"] < 4) | free(x)), lambda x: x["span"])

    return _once(F.array_sort(F.concat(spans, terms)), apart)


def _words_near(rows: DataFrame, by_entity: DataFrame) -> DataFrame:
    """word, entity and n_entity: each word of a text with the nearest identifiers
    of every kind before and after it, if ``by_entity`` holds them."""
    text, none = F.col("text"), F.lit(None)

    def parts(chunks: Column) -> Column:
        def between(before: Column, after: Column) -> Column:
            part = _piece(chunks, F.coalesce(before["end"], F.lit(0).cast("long")), F.coalesce(after["begin"], F.length(text).cast("long")))
            return F.struct(part.alias("part"), F.array(before["value"], after["value"]).alias("values"))

        def of(kind: int) -> Column:
            one = F.filter("spans", lambda s: s["kind"] == kind)
            return F.when(F.size(one) > 0, F.zip_with(F.concat(F.array(none), one), F.concat(one, F.array(none)), between)).otherwise(F.array())

        return F.concat(*(of(kind) for kind in range(4)))

    near = rows.select(F.explode(_once(_chunks(text), parts)).alias("p")).select("p.part", F.explode("p.values").alias("value")).where("value is not null")
    near = near.select("part", F.xxhash64(F.lower("value")).alias("entity")).join(by_entity, "entity")
    words = near.select("entity", "n_entity", F.explode(F.array_distinct(F.split(F.lower("part"), r"\P{L}++"))).alias("w")).where("w <> ''")
    return words.select(F.xxhash64("w").alias("word"), "entity", "n_entity").distinct()


def _telling_words(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """_id, _key and forms: the words of each text that reveal an identifier,
    whether or not the text holds it, as they are written there."""
    total = rows.count()
    vocabulary = F.array_distinct(F.split(F.lower("text"), r"\P{L}++"))
    by_word = docs.select(F.explode(vocabulary).alias("w")).where("w <> ''").groupBy(F.xxhash64("w").alias("word")).agg(F.count("w").alias("n_word"))
    holders = rows.select("text_key", F.explode(F.array_distinct(F.transform("spans", lambda s: F.xxhash64(F.lower(s["value"]))))).alias("entity"))
    holders = holders.groupBy("entity", "text_key").agg(F.count("text_key").alias("copies"))
    by_entity = holders.groupBy("entity").agg(F.sum("copies").alias("n_entity"), F.count("text_key").alias("texts")).where(F.col("texts") >= SUPPORT).drop("texts")
    by_entity = stage_table(by_entity, "shared-identifiers")

    def telling(n_both: Column) -> Column:
        return F.log(n_both * total / (F.col("n_word") * F.col("n_entity"))) >= DISCLOSURE * F.log(total / F.col("n_entity"))

    judged = holders.join(by_entity, "entity", "left_semi").select("text_key").distinct()
    judged = stage_table(judged, "judged-texts")
    texts = _possible(rows.where("text is not null"), F.col("text_key"), judged).join(judged, "text_key", "left_semi")
    near = _words_near(texts, by_entity)
    # at most all texts of the rarer one hold both: pairs that fail even so need no count
    pairs = near.join(by_word, "word").where(telling(F.least("n_word", "n_entity")) & (F.col("n_word") >= SUPPORT))
    pairs = stage_table(pairs, "word-candidates")

    forms = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.explode(F.array_distinct(F.split("text", r"\P{L}++"))).alias("form"))
    forms = forms.where("form <> ''").withColumn("word", F.xxhash64(F.lower("form")))
    forms = stage_table(forms.join(pairs.select("word").distinct(), "word", "left_semi"), "word-places")
    both = forms.select("word", "text_key").distinct().join(pairs, "word").join(holders, ["entity", "text_key"])
    both = both.groupBy("word", "entity", "n_word", "n_entity").agg(F.sum("copies").alias("n_both"), F.count("text_key").alias("texts"))
    words = both.where((F.col("texts") >= SUPPORT) & telling(F.col("n_both"))).select("word").distinct()
    found = forms.join(words, "word", "left_semi").groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    return found.agg(F.collect_set("form").alias("forms"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:begin:end``, comma-joined."""
    kinds = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["begin"], s["end"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in
    brackets, such as ``[EMAIL]``. Overlapping spans become one. Columns and
    rows stay; texts without personal data stay as they are."""
    found = personal_data(docs).where("size(spans) > 0").dropDuplicates(["doc_id", "text_key"])
    id_, key, spans = free_names(docs, "id", "key", "spans")
    found = found.select(F.col("doc_id").alias(id_), F.col("text_key").alias(key), F.col("spans").alias(spans))
    labels = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))
    text = F.col("text")

    def clean(chunks: Column) -> Column:
        def replace(span: Column, reached: Column) -> Column:
            kept = F.concat(_piece(chunks, reached, span["begin"]), F.get(labels, span["kind"]))
            return F.when(span["begin"] >= reached, kept).otherwise("")

        reached = _before_each(F.col(spans), lambda at, span: F.greatest(at, span["end"]))
        rest = _piece(chunks, F.array_max(F.transform(spans, lambda s: s["end"])), F.length(text).cast("long"))
        return F.array_join(F.concat(F.zip_with(spans, reached, replace), F.array(rest)), "")

    at = docs["doc_id"].eqNullSafe(found[id_]) & (F.xxhash64(docs["text"]) == found[key])
    joined = docs.join(found, at, "left").withColumn("text", F.when(F.col(spans).isNull(), text).otherwise(_once(_chunks(text), clean)))
    return joined.select(*docs.columns)
