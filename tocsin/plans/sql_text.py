"""SQL fragments (DuckDB dialect) that restate the text rules, used by the
SQL statements that state what each job returns and test it.

DuckDB's ``lower`` maps 'İ' to plain 'i' and never produces the word-final
sigma, whereas the jobs use full Unicode lowercasing; the fragments rewrite
those two letters first so both engines agree.
"""

from __future__ import annotations


def lower_sql(expr: str) -> str:
    """Full Unicode lowercase of ``expr``."""
    dotted = f"replace({expr}, 'İ', 'i' || chr(775))"
    final_sigma = rf"regexp_replace({dotted}, '(\p{{L}})Σ(\P{{L}}|$)', '\1ς\2', 'g')"
    return f"lower({final_sigma})"


def clean_sql(expr: str) -> str:
    """The cleaning rule of :func:`tocsin.functions.text.clean_text`."""
    low = lower_sql(f"coalesce({expr}, '')")
    spaced = rf"regexp_replace({low}, '[\t-\r\x1c-\x20\x{{85}}\p{{Z}}]+', ' ', 'g')"
    no_url = rf"regexp_replace({spaced}, '(?:https?://|www\.)[^ ]+', '', 'g')"
    return f"trim({no_url}, ' ')"


def words_sql(expr: str) -> str:
    """All words of an already lowercased text."""
    return rf"regexp_extract_all({expr}, '[\p{{L}}\p{{N}}_]+')"


def label_sql(alias: str = "") -> str:
    """The binary label over the six label columns."""
    p = f"{alias}." if alias else ""
    cols = ", ".join(f"{p}{c}" for c in ("toxic", "severe_toxic", "obscene", "threat", "insult", "identity_hate"))
    return f"coalesce(greatest({cols}) >= 1, false)::INTEGER"


def lexicon_sql(lists: tuple[str, ...] | None = ("core", "extended")) -> str:
    """``(list_name, word)`` entries with the fallback for missing lists."""
    stripped = lower_sql(rf"regexp_replace(line, '^[\t-\r\x1c-\x20\x{{85}}\p{{Z}}]+|[\t-\r\x1c-\x20\x{{85}}\p{{Z}}]+$', '', 'g')")
    if lists is None:
        return (
            f"SELECT DISTINCT list_name, {stripped} AS word FROM lexicon_lines "
            f"WHERE {stripped} <> '' AND NOT starts_with({stripped}, '#')"
        )
    names = ", ".join(f"('{n}')" for n in lists)
    in_list = ", ".join(f"'{n}'" for n in lists)
    return f"""
        SELECT DISTINCT list_name, {stripped} AS word FROM lexicon_lines
        WHERE list_name IN ({in_list}) AND {stripped} <> '' AND NOT starts_with({stripped}, '#')
        UNION ALL
        SELECT r.list_name, w.word
        FROM (VALUES {names}) r(list_name)
        CROSS JOIN (VALUES ('stupid'), ('idiot'), ('hate'), ('kill'), ('dumb'), ('ugly'), ('trash')) w(word)
        WHERE r.list_name NOT IN (SELECT list_name FROM lexicon_lines)
    """


def distinct_comments_sql() -> str:
    """One row per comment_id (copies are identical)."""
    return "(SELECT * FROM comments QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY ingested_at) = 1)"


def flag_sql(text_expr: str, list_name: str = "core") -> str:
    """1 when a word of the lowercased text is an entry of the list."""
    return (
        f"(CASE WHEN len(list_intersect({words_sql(text_expr)}, "
        f"(SELECT coalesce(list(word), []) FROM ({lexicon_sql((list_name,))}) WHERE list_name = '{list_name}'))) > 0 "
        f"THEN 1 ELSE 0 END)"
    )
