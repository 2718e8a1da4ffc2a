"""Find credentials in texts: known forms by pattern, unknown ones by their entropy.

Everything here is Spark SQL. A pattern's matches and the pieces of text between
them, taken together, give the position of every match.

Besides the known forms, long strings of one character class that hold a digit
are candidates. A window slides over each candidate while the counts of its
characters are updated for the one that enters and the one that leaves. If the
Shannon entropy of some window is as high as that of random characters, the
candidate counts as a secret, unless an allow-list names it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, functions as F

#: Known forms, in the order in which spans that begin together are listed: pattern,
#: group that is measured, and its least length.
KNOWN_FORMS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),  # whole runs; shorter ones are too many to list
}
#: Cheap tests that every text with a known form passes; random-looking strings hold a digit.
_SIGNS = {"assign": r"(?i)password|passwd|secret|token|api_?key", "access": "AKIA", "hex": "[0-9a-f]{24}"}
_DIGIT = "[0-9]"

#: Character classes: pattern of candidates, the class's characters, window, and least entropy in bits of a window.
#: Random windows of 20 reach about 3.2 bits in the first class, 4.1 in the second and 3.8 in the others, which hold
#: keys in one case such as base32. Nearly all random windows reach the least entropy.
CLASSES = {
    "entropy_hex": (r"(?<![0-9A-Za-z])(?=[a-fA-F]*[0-9])(?=[0-9]*[a-fA-F])[0-9a-fA-F]{20,}(?![0-9A-Za-z])",
                    "0123456789abcdef", 20, 2.9),
    "entropy_base64": (r"(?<![0-9A-Za-z+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9a-z+/_-]*[A-Z])(?=[0-9A-Z+/_-]*[a-z])"
                       r"[0-9A-Za-z+/_-]{20,}",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 20, 3.7),
    "entropy_lower": (r"(?<![0-9A-Za-z])(?=[a-z]*[0-9])(?=[0-9a-f]*[g-z])[0-9a-z]{20,}(?![0-9A-Za-z])",
                      "abcdefghijklmnopqrstuvwxyz0123456789", 20, 3.4),
    "entropy_upper": (r"(?<![0-9A-Za-z])(?=[A-Z]*[0-9])(?=[0-9A-F]*[G-Z])[0-9A-Z]{20,}(?![0-9A-Za-z])",
                      "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 20, 3.3),
}

#: Published values that look like secrets and are none: digests of the empty text by MD5, SHA-1 and SHA-256.
ALLOWED = ("d41d8cd98f00b204e9800998ecf8427e", "da39a3ee5e6b4b0d3255bfef95601890afd80709",
           "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855")

#: Matches that are gathered at a time.
BLOCK = 500

KINDS = (*KNOWN_FORMS, *CLASSES)
_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _walk(items: Column, output: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Go through an array with a running position; returns the outputs in blocks of ``BLOCK``.

    ``step`` takes the position and an item and returns the next position and an output of
    type ``output``. Each step copies only the outputs of its own block, so time grows in
    proportion to the array.
    """
    def state(at: Column, out: Column) -> Column:
        return F.struct(at.alias("at"), out.alias("out"))

    def one(so_far: Column, item: Column) -> Column:
        at, found = step(so_far["at"], item)
        return state(at, F.concat(so_far["out"], F.array(found.cast(output))))

    def block(so_far: Column, some: Column) -> Column:
        done = F.aggregate(some, state(so_far["at"], F.array().cast(f"array<{output}>")), one)
        return F.transform(F.array(done), lambda d: state(d["at"], F.concat(so_far["out"], F.array(d["out"]))))[0]

    def in_blocks(whole: Column) -> Column:
        firsts = F.when(F.size(whole) > 0, F.sequence(F.lit(1), F.size(whole), F.lit(BLOCK))).otherwise(F.array().cast("array<int>"))
        return F.transform(firsts, lambda first: F.slice(whole, first, F.lit(BLOCK)))

    # A one-element array binds the items, so that they are worked out once and not for every block.
    blocks = F.flatten(F.transform(F.array(items), in_blocks))
    return F.aggregate(blocks, state(F.lit(0), F.array().cast(f"array<array<{output}>>")), block, lambda end: end["out"])


def _matches(text: Column, pattern: str, kind: int) -> Column:
    """Every match of a pattern from left to right as (start, kind, end, value)."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)

    def step(at: Column, pair: Column) -> tuple[Column, Column]:
        begin = at + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        return end, F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair["value"].alias("value"))

    pairs = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found,
                       lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    return F.flatten(_walk(pairs, "struct<start:int,kind:int,end:int,value:string>", step))


def _known(text: Column, name: str, allowed: Sequence[str]) -> Column:
    """Spans of a known form, without the matches that are too short or whose value is allowed."""
    pattern, group, least = KNOWN_FORMS[name]
    measured = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    spans = F.zip_with(_matches(text, pattern, KINDS.index(name)), measured,
                       lambda span, value: F.when((F.length(value) >= least) & ~_is_allowed(value, allowed), span))
    return F.filter(spans, lambda span: span.isNotNull())


def _is_allowed(value: Column, allowed: Sequence[str]) -> Column:
    return F.lower(value).isin(*map(str.lower, allowed)) if allowed else F.lit(False)


def window_entropy(value: Column, alphabet: str, window: int) -> Column:
    """Highest Shannon entropy, in bits, of any window of a string over an alphabet.

    Keeps one count per character. A window's entropy is log2(window) less the sum
    of count * log2(count) over the window's length, and each step changes two
    counts. Characters outside the alphabet share the last count.
    """
    size = len(alphabet)
    characters = F.filter(F.split(value, ""), lambda c: c != "")

    def slot(character: Column) -> Column:
        place = F.instr(F.lit(alphabet), character)
        return F.when(place > 0, place).otherwise(size)

    def weight(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(0.0)

    def step(state: Column, move: Column) -> Column:
        enters, leaves, counts = move["enters"], move["leaves"], state["counts"]
        grown, shrunk = F.element_at(counts, enters), F.element_at(counts, F.greatest(leaves, F.lit(1)))
        total = (state["total"] + F.when(enters == leaves, 0.0).otherwise(weight(grown + 1) - weight(grown))
                 + F.when((leaves == 0) | (enters == leaves), 0.0).otherwise(weight(shrunk - 1) - weight(shrunk)))
        moved = F.transform(counts, lambda n, k: n + (k + 1 == enters).cast("int") - (k + 1 == leaves).cast("int"))
        read = state["read"] + 1
        entropy = F.when(read >= window, F.log2(F.lit(float(window))) - total / window).otherwise(0.0)
        return F.struct(moved.alias("counts"), total.alias("total"), read.alias("read"),
                        F.greatest(state["best"], entropy).alias("best"))

    slots = F.transform(characters, slot)
    before = F.slice(F.concat(F.array_repeat(F.lit(0), window), slots), F.lit(1), F.size(slots))
    moves = F.zip_with(slots, before, lambda enters, leaves: F.struct(enters.alias("enters"), leaves.alias("leaves")))
    start = F.struct(F.array_repeat(F.lit(0), size).alias("counts"), F.lit(0.0).alias("total"), F.lit(0).alias("read"),
                     F.lit(0.0).alias("best"))
    return F.aggregate(moves, start, step, lambda state: state["best"])


def _random_looking(text: Column, name: str, allowed: Sequence[str]) -> Column:
    """Spans of a character class's candidates with a window of high entropy that no allow-list entry covers."""
    pattern, alphabet, window, least = CLASSES[name]

    def suspicious(span: Column) -> Column:
        value = F.lower(span["value"]) if name == "entropy_hex" else span["value"]
        return ~_is_allowed(value, allowed) & (window_entropy(value, alphabet, window) >= least)

    return F.filter(_matches(text, pattern, KINDS.index(name)), suspicious)


def with_secret_spans(docs: DataFrame, text_col: str = "text", spans_col: str = "secret_spans",
                      allowed: Sequence[str] = ALLOWED, allowed_in_known_forms: Sequence[str] = ()) -> DataFrame:
    """Add a column with all secrets of a text: an array of (start, kind, end), by start and then kind.

    Positions count code points from 0 and the end is exclusive. ``kind`` is a place
    in ``KINDS``. ``allowed`` suppresses random-looking strings; known forms are reported
    unless their value is in ``allowed_in_known_forms``. Null and empty texts have an empty
    array. Repeated rows are each searched; texts of any length are searched whole.

    Each kind's cheap test comes first, in a projection of its own, so that the
    costly patterns only run over the few texts that can match.
    """
    text = F.col(text_col)
    signs = {name: text.rlike(sign) for name, sign in _SIGNS.items()}
    signs |= {name: text.rlike(_DIGIT) & text.rlike(CLASSES[name][0]) for name in CLASSES}
    probes = {f"_{spans_col}_{name}": F.when(sign, text) for name, sign in signs.items()}
    found = [_known(F.col(f"_{spans_col}_{name}"), name, allowed_in_known_forms) for name in KNOWN_FORMS]
    found += [_random_looking(F.col(f"_{spans_col}_{name}"), name, allowed) for name in CLASSES]
    plain = [F.transform(F.coalesce(spans, F.array()), lambda s: F.struct(s["start"], s["kind"], s["end"])).cast(_SPANS)
             for spans in found]
    return docs.withColumns(probes).withColumn(spans_col, F.array_sort(F.concat(*plain))).drop(*probes)


def spans_as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every secret replaced by a mark; spans that overlap are replaced together."""
    def step(at: Column, span: Column) -> tuple[Column, Column]:
        gap_end = F.greatest(span["start"], at)
        return F.greatest(at, span["end"]), F.struct(
            at.alias("from"), gap_end.alias("to"), F.greatest(at, span["end"]).alias("end"), (span["start"] >= at).alias("fresh"))

    def written(block: Column) -> Column:
        """The block's part of the text, cut out once, with its gaps and marks."""
        begin, end = block[0]["from"], F.element_at(block, -1)["end"]
        return F.array_join(F.flatten(F.transform(F.array(F.substr(text, begin + 1, end - begin)), lambda part: F.transform(
            block, lambda piece: F.concat(F.substr(part, piece["from"] - begin + 1, piece["to"] - piece["from"]),
                                          F.when(piece["fresh"], F.lit(mark)).otherwise(""))))), "")

    blocks = _walk(spans, "struct<from:int,to:int,end:int,fresh:boolean>", step)
    rest = F.substr(text, F.array_max(F.transform(spans, lambda span: span["end"])) + 1)
    return F.when(F.size(spans) == 0, text).otherwise(F.concat(F.array_join(F.transform(blocks, written), ""), rest))


def redact_documents(docs: DataFrame, text_col: str = "text", length_col: str = "n_chars",
                     allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Replace the secrets in the documents' texts and set their lengths anew; other columns and rows stay.

    Allowed values stay too, whatever form they have.
    """
    spans = "_secret_spans"
    found = with_secret_spans(docs, text_col, spans, allowed, allowed_in_known_forms=allowed)
    changed = F.size(spans) > 0
    out = found.withColumn(text_col, redacted(F.col(text_col), F.col(spans)))
    if length_col in docs.columns:
        length = F.length(text_col).cast(docs.schema[length_col].dataType)
        out = out.withColumn(length_col, F.when(changed, length).otherwise(F.col(length_col)))
    return out.drop(spans)
