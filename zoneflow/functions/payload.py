"""Column expressions for pushed-record payloads.

Every function here takes and returns a ``Column`` built only from Spark's
own functions, so the work stays inside the JVM, runs the same way in batch
and streaming plans, and composes inside higher-order lambdas (the delivery
envelope is transformed element by element without exploding it).

The rules follow the ingest transformer: base64 with padding, strict UTF-8,
outer white space removed, exactly one JSON object, top-level keys
lower-cased with the later key winning, one JSON line per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that Python's str.strip() removes: ASCII white space, the
# information separators U+001C..U+001F, NEL, no-break space, the Unicode
# space separators U+1680 and U+2000..U+200A, line and paragraph
# separators, narrow no-break space, medium mathematical space and the
# ideographic space. U+FEFF (byte-order mark) is deliberately absent.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 "
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "    　"
)

# Anything outside the standard base64 alphabet is discarded before decoding.
_BASE64_FOREIGN = r"[^A-Za-z0-9+/=]"
_BASE64_ONLY = r"\A[A-Za-z0-9+/=]*\z"

# A decimal number: optional sign, digits with an optional point, optional exponent.
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# The byte sequences of one UTF-8 character, each byte read as a Latin-1 character.
_UTF8_CHARACTER = (
    r"[\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}"
    r"|\xED[\x80-\x9F][\x80-\xBF]|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2}"
)

# Settings the parse relies on; see ``zoneflow.settings.require_json_settings``.
PAYLOAD_SCHEMA = "map<string,variant>"
# The same object with every value as text, which keeps how numbers are written.
TEXT_SCHEMA = "map<string,string>"
# The object without its members: they are checked, but no value is built.
CHECK_SCHEMA = "struct<h:string>"
_STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

OK, DROPPED, FAILED = "Ok", "Dropped", "ProcessingFailed"
STATUSES = (OK, DROPPED, FAILED)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(text: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner text is untouched."""
    return F.btrim(_col(text), F.lit(UNICODE_WHITESPACE))


def _base64_characters(data: Column) -> Column:
    """Data without characters outside the alphabet.

    Searching a text for them takes far longer than matching it whole, so only
    data that has some is searched.
    """
    return F.when(data.rlike(_BASE64_ONLY), data).otherwise(F.regexp_replace(data, _BASE64_FOREIGN, ""))


def _cleaned_bytes(data: Column) -> Column:
    """Decode base64 after removing characters outside the alphabet."""
    cleaned = F.regexp_replace(data, _BASE64_FOREIGN, "")
    return F.when(F.length(cleaned) % 4 == 0, F.try_to_binary(cleaned, F.lit("base64")))


def base64_bytes(data: Column | str) -> Column:
    """Decode base64 the way a lenient-alphabet, strict-padding decoder does.

    Foreign characters are dropped first; what remains must have a length that
    is a multiple of four and be valid padded base64, else the result is null.

    Most data decodes as it is. Spark's decoder skips white space and also takes
    data without its padding, so bytes that don't fill their last group of three
    count only if there is padding. Only the rest is searched for foreign
    characters, which takes far longer than decoding.
    """
    data = _col(data)
    whole = F.filter(
        F.array(F.try_to_binary(data, F.lit("base64"))),
        lambda raw: (F.octet_length(raw) % 3 == 0) | data.contains(F.lit("=")),
    )
    return F.coalesce(F.get(whole, F.lit(0)), _cleaned_bytes(data))


def utf8_text(raw: Column) -> Column:
    """Bytes to text, null unless the bytes are strictly valid UTF-8."""
    return F.try_validate_utf8(raw.cast("string"))


def decode_payload(data: Column | str) -> Column:
    """base64 -> strict UTF-8 -> outer white space stripped; null when undecodable.

    Frames should use ``with_payload``, which does the same in less time.
    """
    return strip_unicode(utf8_text(base64_bytes(data)))


def with_payload(df: DataFrame, data: Column, name: str = "_payload") -> DataFrame:
    """Add ``decode_payload`` of ``data`` as column ``name``.

    Bytes and text are projections of their own, so each is computed once and can
    be looked at before the slow steps: only data that doesn't decode as it is gets
    searched for foreign characters, and texts within braces need no stripping.
    """
    raw, text = F.col("_raw"), F.col("_text")
    whole = (F.octet_length(raw) % 3 == 0) | data.contains(F.lit("="))
    within_braces = text.startswith("{") & text.endswith("}")
    staged = df.withColumn("_raw", F.try_to_binary(data, F.lit("base64")))
    staged = staged.withColumn("_text", utf8_text(F.coalesce(F.when(whole, raw), _cleaned_bytes(data))))
    return staged.withColumn(name, F.when(within_braces, text).otherwise(strip_unicode(text))).drop("_raw", "_text")


def decode_failure(data: Column | str) -> Column:
    """Short reason why ``decode_payload`` gave null, or null when it did not."""
    data = _col(data)
    raw = base64_bytes(data)
    return (
        F.when(data.isNull(), F.lit("data is null"))
        .when(raw.isNull(), F.lit("data is not valid padded base64"))
        .when(utf8_text(raw).isNull(), F.lit("payload is not valid UTF-8"))
    )


def wrap_for_parse(payload: Column, digest: Column) -> Column:
    """The payload wrapped with its own digest, ready for ``parse_wrapped``."""
    return F.concat(F.lit("["), payload, F.lit(',{"h":"'), digest, F.lit('"}]'))


def parse_wrapped(wrapped: Column, schema: str = PAYLOAD_SCHEMA) -> Column:
    """Strict parse of a wrapped payload into an array: the payload's object, then its digest."""
    return F.from_json(wrapped, f"array<{schema}>", _STRICT_JSON)


def object_from(parsed: Column, digest: Column) -> Column:
    """The parsed object, or null unless exactly the payload and its digest were read."""
    proof = F.get(parsed, F.lit(1))["h"].cast("string")
    return F.when((F.size(parsed) == 2) & (proof == digest), F.get(parsed, F.lit(0)))


def parse_object(payload: Column | str) -> Column:
    """Parse text strictly as exactly one JSON object.

    Returns ``map<string,variant>`` with top-level keys in written order
    (repeated keys kept; see ``dedupe_last``) or null when the text is not one
    standard JSON object. Spark's JSON reader stops at the end of the first
    value and ignores what follows, so the payload is wrapped together with its
    own MD5 digest in an array of two: text after the object, such as further
    members or a second object, adds elements or breaks the array, and no
    payload can contain its own digest.

    As one expression the parse appears more than once; frames should use
    ``with_object``, which stages it so each payload is parsed once.
    """
    payload = _col(payload)
    digest = F.md5(payload)
    return object_from(parse_wrapped(wrap_for_parse(payload, digest)), digest)


def with_object(df: DataFrame, text: Column, name: str = "_object", schema: str = PAYLOAD_SCHEMA) -> DataFrame:
    """Add the strictly parsed object of ``text`` as column ``name``, parsing each row once.

    Digest, parse and check are separate projections: each intermediate is
    referenced more than once and is not cheap, so Catalyst keeps them apart
    instead of inlining (and re-evaluating) them.
    """
    staged = df.withColumn("_obj_digest", F.md5(text)).withColumn(
        "_obj_parsed", parse_wrapped(wrap_for_parse(text, F.col("_obj_digest")), schema)
    )
    return staged.withColumn(name, object_from(F.col("_obj_parsed"), F.col("_obj_digest"))).drop(
        "_obj_digest", "_obj_parsed"
    )


def keep_present(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Add ``value`` as column ``name`` and keep only rows where it is not null.

    A ``Filter`` on a computed column is pushed below its projection with the
    expression copied in, so the value would be computed twice; a generator
    over a one-element array drops the nulls with a single evaluation.
    """
    return df.select("*", F.explode(F.filter(F.array(value), lambda v: v.isNotNull())).alias(name))


def fixed(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Add ``value`` as column ``name`` so that later filters on it don't compute it again."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def dedupe_last(entries: Column, key=lambda e: e["key"]) -> Column:
    """Keep, for each key, only the last entry of an array of key/value structs.

    Quadratic in the number of entries, so it only runs when ``array_distinct``
    shows a repeat; most records skip it.
    """
    keys = F.transform(entries, key)
    last_only = F.filter(
        entries,
        lambda e, i: ~F.exists(
            F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))),
            lambda x: key(x) == key(e),
        ),
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(last_only)


def object_entries(obj: Column) -> Column:
    """Top-level entries of a parsed object, exact repeats resolved to the last value."""
    return dedupe_last(F.map_entries(obj))


def lowercase_entries(obj: Column) -> Column:
    """Top-level entries with keys lower-cased; on a clash the later key wins."""
    lowered = F.transform(
        F.map_entries(obj),
        lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")),
    )
    return dedupe_last(lowered)


def with_lowercase_keys(df: DataFrame, obj: Column, name: str) -> DataFrame:
    """Add ``obj`` with lower-cased, unique top-level keys as column ``name``.

    The lower-cased entries are their own projection, so the clash check and
    the dedupe read a column instead of recomputing the entries.
    """
    staged = df.withColumn(
        "_lc_entries",
        F.transform(F.map_entries(obj), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value"))),
    )
    return staged.withColumn(name, F.map_from_entries(dedupe_last(F.col("_lc_entries")))).drop("_lc_entries")


def lowercase_keys(obj: Column) -> Column:
    """``map<string,variant>`` with lower-cased, unique top-level keys."""
    return F.map_from_entries(lowercase_entries(obj))


def object_json(entries: Column) -> Column:
    """JSON text of an object given as unique key/value entries."""
    return F.to_json(F.map_from_entries(entries))


def encode_ndjson(obj_json: Column) -> Column:
    """One JSON line with a final line feed, as standard padded base64 without line breaks."""
    encoded = F.base64(F.encode(F.concat(obj_json, F.lit("\n")), "UTF-8"))
    return F.regexp_replace(encoded, "[\r\n]", "")


def value_text(value: Column) -> Column:
    """A JSON value as text: strings as their value, other values as JSON text, null as null."""
    return value.cast("string")


def written_value(value: Column, line: Column) -> Column:
    """A value parsed as text, with a large number as the line has it.

    Spark spells numbers of eight and more digits before the point with an
    exponent. Where the line does not contain that spelling, the plain one is
    returned instead.
    """
    plain = F.regexp_replace(value.try_cast("decimal(38,10)").cast("string"), r"\.?0+$", "")
    respelled = value.rlike(r"^-?[0-9]\.[0-9]+E[0-9]+$") & ~line.contains(value)
    return F.when(respelled, F.coalesce(plain, value)).otherwise(value)


def recovered_text(data: Column) -> Column:
    """The text that is left of damaged base64 data once its invalid parts are removed.

    Characters outside the alphabet go and padding is renewed; of the decoded
    bytes, those that are part of no UTF-8 character go; then white space and
    byte-order marks at both ends. Null where the data can't be decoded. Only bytes
    that are not valid UTF-8 are taken apart.
    """
    body = F.translate(_base64_characters(data), "=", "")
    padded = F.concat(body, F.repeat(F.lit("="), F.pmod(-F.length(body), F.lit(4)).cast("int")))
    raw = F.when(F.length(body) % 4 != 1, F.try_to_binary(padded, F.lit("base64")))
    sound = F.regexp_replace(F.decode(raw, "ISO-8859-1"), f"(?s)({_UTF8_CHARACTER})|.", "$1")
    text = F.coalesce(utf8_text(raw), F.encode(sound, "ISO-8859-1").cast("string"))
    return F.btrim(text, F.lit(UNICODE_WHITESPACE + "\ufeff"))


def classify(payload: Column, obj: Column) -> Column:
    """Transformer status from a decoded payload and its parsed object."""
    return (
        F.when(payload == "", F.lit(DROPPED))
        .when(obj.isNull(), F.lit(FAILED))
        .otherwise(F.lit(OK))
    )


def sales_decimal(value: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Read a sales value as an exact decimal, rounding half away from zero.

    Text is stripped of outer white space and must look like a decimal number
    (sign, digits, optional point, optional exponent); anything else, and any
    value that overflows ``decimal(precision, scale)`` once rounded, is null.
    Never raises, whatever the session's ANSI setting.
    """
    target = f"decimal({precision},{scale})"
    text = strip_unicode(_col(value).cast("string"))
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast(target))
