"""Text expressions: cleaners, tokenizers and length measures.

Every function here builds a Spark SQL expression, so the work stays in the
JVM (no Python UDF) and Catalyst can fuse it into whole-stage code. The
cleaners are produced as SQL text first (``*_sql``) because the same text is
embedded in saved ML pipelines (``SQLTransformer``), which must reproduce the
exact cleaning used at training time.

Regular expressions are written with ``\\x{...}`` escapes only, so the same
pattern strings work in Java's regex engine and in RE2.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() defines it: ASCII tab, line
# feed, vertical tab, form feed, carriage return, the four information
# separators U+001C-U+001F, space, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F and U+3000. (Java's \s is ASCII only.)
WS_CLASS = (
    r"\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
WS = f"[{WS_CLASS}]"
WS_CHARS = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
NON_WS = f"[^{WS_CLASS}]"

# Emoji and pictograph ranges removed by the message and news cleaners:
# U+1F600-1F64F, U+1F300-1F5FF, U+1F680-1F6FF, U+1F1E0-1F1FF, U+2702-27B0
# and U+24C2-1F251 (the last one also covers CJK text). Ranges that overlap or
# follow each other are one here, as every character is tried against each range.
EMOJI = r"[\x{24C2}-\x{1F251}\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}]"

# The 28 ASCII punctuation characters deleted before splitting content
# words: all of ASCII punctuation except comma, double quote, backslash and
# tilde.
CONTENT_PUNCTUATION = "!#$%&'()*+-./:;<=>?@[]^_`{|}"

# Word characters for n-gram and term tokens: letters, marks, decimal
# digits and underscore.
WORD_CLASS = r"\p{L}\p{M}\p{Nd}_"
NGRAM_TOKEN = f"[{WORD_CLASS}]{{2,}}"
TERM_TOKEN = f"[{WORD_CLASS}][{WORD_CLASS}']*"
# Tokens for language identification: letters, decimal digits, apostrophes.
LANGUAGE_TOKEN = r"[\p{L}\p{Nd}']+"

# Boilerplate removed from news posts: the Ukrainian call to subscribe and
# the update marker, both case-sensitive.
NEWS_BOILERPLATE = ("підписатися", "UPD")


def sql_str(value: str) -> str:
    """A Spark SQL string literal holding exactly ``value``."""
    out = []
    for ch in value:
        if ch == "\\":
            out.append("\\\\")
        elif ch == "'":
            out.append("\\'")
        elif ch == "\n":
            out.append("\\n")
        elif ch == "\r":
            out.append("\\r")
        elif ch == "\t":
            out.append("\\t")
        elif ord(ch) < 0x20 or 0x7F <= ord(ch) < 0xA0 or ch in "​ ":
            out.append("\\u%04x" % ord(ch))
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


# --- cleaning steps: each maps the SQL text of an expression to a new one ----


def _strip_quoted(x: str) -> str:
    # A text opening with a double quote loses its first and last two chars.
    return (
        f"(CASE WHEN startswith({x}, '\"') "
        f"THEN substr({x}, 2, greatest(char_length({x}) - 3, 0)) ELSE {x} END)"
    )


def _strip_outer_ws(x: str) -> str:
    return f"trim(BOTH {sql_str(WS_CHARS)} FROM {x})"


def _lower(x: str) -> str:
    return f"lower({x})"


def _drop_urls(x: str) -> str:
    return f"regexp_replace({x}, {sql_str('http' + NON_WS + '*')}, '')"


def _drop_line_feeds_and_nbsp(x: str) -> str:
    return f"replace(replace({x}, {sql_str(chr(10))}, ''), '&nbsp;', '')"


def _unicode_spaces(x: str) -> str:
    return f"replace(replace({x}, {sql_str(chr(0xA0))}, ' '), {sql_str(chr(0x200B))}, ' ')"


def _undouble_quotes(x: str) -> str:
    return f"replace({x}, '\"\"', '\"')"


def _drop_slashes_and_ellipses(x: str) -> str:
    return f"replace(replace({x}, '/', ''), '...', '')"


def _drop_bracket_markers(x: str) -> str:
    for marker in ("[...]", "[---]", "[--]", "[]"):
        x = f"replace({x}, {sql_str(marker)}, '')"
    return x


def _drop_brackets_and_bold(x: str) -> str:
    for bracket in "[]()":
        x = f"replace({x}, '{bracket}', '')"
    return f"replace({x}, '**', '')"


def _collapse_spaces(x: str) -> str:
    return f"regexp_replace({x}, '  +', ' ')"


def _drop_news_boilerplate(x: str) -> str:
    for phrase in NEWS_BOILERPLATE:
        x = f"replace({x}, {sql_str(phrase)}, '')"
    return x


def _drop_emoji(x: str) -> str:
    return f"regexp_replace({x}, {sql_str(EMOJI)}, '')"


# The three cleaning profiles, as ordered step lists.
MESSAGE_PROFILE = (
    _strip_quoted,
    _lower,
    _drop_urls,
    _drop_line_feeds_and_nbsp,
    _unicode_spaces,
    _undouble_quotes,
    _drop_slashes_and_ellipses,
    _drop_bracket_markers,
    _drop_brackets_and_bold,
    _collapse_spaces,
    _drop_emoji,
    _strip_outer_ws,
)
NEWS_PROFILE = (
    _strip_quoted,
    _drop_urls,
    _drop_line_feeds_and_nbsp,
    _unicode_spaces,
    _undouble_quotes,
    _drop_slashes_and_ellipses,
    _drop_bracket_markers,
    _drop_brackets_and_bold,
    _collapse_spaces,
    _drop_news_boilerplate,
    _drop_emoji,
    _strip_outer_ws,
)
RECORD_PROFILE = (
    _strip_quoted,
    _strip_outer_ws,
    _drop_line_feeds_and_nbsp,
    _undouble_quotes,
    _drop_slashes_and_ellipses,
    _drop_bracket_markers,
    _collapse_spaces,
)


def clean_sql(column_sql: str, profile: Sequence) -> str:
    """SQL text applying a cleaning profile to the SQL expression given."""
    x = column_sql
    for step in profile:
        x = step(x)
    return x


def _col_sql(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def normalize_message_sql(column: str = "text") -> str:
    return clean_sql(_col_sql(column), MESSAGE_PROFILE)


def normalize_message_text(column: str = "text") -> Column:
    """Chat message cleaner: lower-cases; removes URLs, markup, brackets, emoji."""
    return F.expr(normalize_message_sql(column))


def normalize_news_text(column: str = "text") -> Column:
    """News cleaner: the message steps without lower-casing, plus boilerplate."""
    return F.expr(clean_sql(_col_sql(column), NEWS_PROFILE))


def normalize_record_text(column: str = "record") -> Column:
    """Light cleaner for repaired dump records (quotes, breaks, markers)."""
    return F.expr(clean_sql(_col_sql(column), RECORD_PROFILE))


# --- tokenizers and measures --------------------------------------------------


def _in_list_sql(var: str, words: Iterable[str]) -> str:
    words = list(words)
    if not words:
        return "false"
    # Catalyst turns a long literal IN list into a hash-set lookup (InSet).
    return f"{var} IN ({', '.join(sql_str(w) for w in words)})"


def split_words(column: Column | str) -> Column:
    """Array of the maximal runs of non-white-space characters."""
    col = F.col(column) if isinstance(column, str) else column
    return F.filter(F.split(col, WS + "+"), lambda w: w != "")


def content_words_sql(column_sql: str, stop_words: Iterable[str]) -> str:
    # One pass drops the punctuation and makes all white space plain spaces, which need no regular expression to split on.
    spaced = f"translate({column_sql}, {sql_str(WS_CHARS + CONTENT_PUNCTUATION)}, {sql_str(' ' * len(WS_CHARS))})"
    return f"filter(split(lower({spaced}), ' '), w -> w != '' AND NOT ({_in_list_sql('w', stop_words)}))"


def content_words(column: str, stop_words: Iterable[str]) -> Column:
    """Lower-case content words: punctuation deleted, stop words removed.

    Order and repeats are kept. ``stop_words`` is a small fixed list; it is
    inlined as a hash-set membership test.
    """
    return F.expr(content_words_sql(_col_sql(column), stop_words))


def n_chars(column: Column | str) -> Column:
    """Length in Unicode code points."""
    col = F.col(column) if isinstance(column, str) else column
    return F.char_length(col)


def n_words(column: Column | str) -> Column:
    """Number of maximal runs of non-white-space characters."""
    col = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.regexp_count(col, F.lit(NON_WS + "+")), F.lit(0)).cast("int")


def ngram_tokens(column: Column | str) -> Column:
    """Lower-cased runs of two or more word characters, in order."""
    col = F.col(column) if isinstance(column, str) else column
    return F.transform(F.regexp_extract_all(col, F.lit(NGRAM_TOKEN), 0), lambda t: F.lower(t))


def term_tokens(column: Column | str) -> Column:
    """Word-cloud tokens: a word character, then word characters or apostrophes."""
    col = F.col(column) if isinstance(column, str) else column
    return F.regexp_extract_all(col, F.lit(TERM_TOKEN), 0)


def language_tokens(column: Column | str) -> Column:
    """Runs of letters, digits and apostrophes of the lower-cased text."""
    col = F.col(column) if isinstance(column, str) else column
    return F.regexp_extract_all(F.lower(col), F.lit(LANGUAGE_TOKEN), 0)


def count_in_set(tokens: Column, words: Iterable[str]) -> Column:
    """How many elements of ``tokens`` (repeats counted) are in ``words``."""
    words = sorted(set(words))
    if not words:
        return F.lit(0)
    return F.size(F.filter(tokens, lambda t: t.isin(words)))
