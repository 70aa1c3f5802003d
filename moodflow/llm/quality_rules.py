"""Line-first cleaning: drop bad lines, then reject documents that lose too much text.

Each line that holds a word is judged by three rules:

- boilerplate: at least an eighth of its words are notices that sites put on every page
  (cookies, scripts, ...), so that a long line may mention one;
- navigation: at least a quarter of its words are menu separators such as ``|``, or it has
  no sentence end and half of its words are menu entries. Short lines in a row count as one
  line here. Rows of tables are no navigation;
- punctuation: half of its words, at least four, carry a doubled mark (``BUY!!``,
  ``word###``). Dialogue, citations, prices and code have single marks.

A document is kept when the lines that pass hold at least `MIN_KEPT_SHARE` of
its words, and it passes two checks of the whole text: a least number of words
and a largest share of repeated word triples. The whole text is read, one row at
a time, so no row is moved between tasks.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from moodflow.llm import words as W

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_KEPT_SHARE = 0.7

SEPARATORS = frozenset("| || » › • > >> ::".encode().split())
#: Notices of web pages in English, German, French and Spanish, in lower case.
NOTICES = tuple(
    notice.encode()
    for notice in (
        "accept all cookies", "we use cookies", "this site uses cookies", "enable javascript",
        "javascript is disabled", "all rights reserved", "terms of use", "privacy policy",
        "subscribe to our newsletter", "lorem ipsum", "skip to content",
        "wir verwenden cookies", "diese seite verwendet cookies", "alle cookies akzeptieren", "javascript ist deaktiviert",
        "alle rechte vorbehalten", "nutzungsbedingungen", "datenschutzerklärung", "newsletter abonnieren", "zum inhalt springen",
        "nous utilisons des cookies", "ce site utilise des cookies", "accepter tous les cookies", "activer javascript",
        "tous droits réservés", "conditions d'utilisation", "politique de confidentialité", "aller au contenu",
        "utilizamos cookies", "este sitio utiliza cookies", "aceptar todas las cookies", "activar javascript",
        "todos los derechos reservados", "términos de uso", "política de privacidad", "saltar al contenido",
    )
)
#: Words of menu entries in the same languages.
MENU_WORDS = frozenset(
    (
        "home about contact login logout register search menu sitemap help shop cart news blog faq imprint products services "
        "startseite über uns kontakt anmelden abmelden registrieren suche hilfe warenkorb impressum datenschutz produkte leistungen "
        "accueil à propos connexion déconnexion inscription recherche aide panier boutique actualités produits "
        "inicio acerca contacto entrar salir registrarse buscar ayuda carrito tienda noticias productos servicios"
    ).encode().split()
)
#: A mark that is doubled right after a letter, digit or mark of a word.
DOUBLED = re.compile(rb"[^\s!?#$%&*@^~]([!?#$%&*@^~])\1+")
_DOUBLES = tuple(bytes([mark, mark]) for mark in b"!?#$%&*@^~")
_SENTENCE_ENDS = frozenset(b".!?:;,")
_SHORT_LINE, _LONG_MENU = 3, 15

REPORT = pa.struct(
    {name: pa.int64() for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
    | {"base_failed": pa.bool_(), "kept_share": pa.float64(), "kept": pa.bool_(), "clean_text": pa.string()}
)
_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept_share double, kept boolean, clean_text string"
)


def _table(members: bytes) -> np.ndarray:
    found = np.zeros(256, dtype=bool)
    found[list(members)] = True
    return found


_SYMBOLS = _table(b"#*$%&|<>")
_CHARACTERS = ~_table(bytes(range(0x80, 0xC0)))  # UTF-8 continuation bytes start no character


def _separators(words: list[bytes]) -> int:
    """Separators between the words of a line; leading ones are bullets or quotation marks."""
    first = next((i for i, word in enumerate(words) if word not in SEPARATORS), len(words))
    return sum(word in SEPARATORS for word in words[first:])


def _is_table_row(line: int, lines: list[list[bytes]]) -> bool:
    """Whether a line has bars at both ends, or one beside it has as many bars and other words."""
    words = lines[line]
    if words[0] == words[-1] == b"|":
        return True
    beside = [lines[at] for at in (line - 1, line + 1) if 0 <= at < len(lines)]
    return b"|" in words and any(other != words and other.count(b"|") == words.count(b"|") for other in beside)


def _menus(lines: list[list[bytes]], lowered: list[bytes]) -> set[int]:
    """Lines of menu entries: by themselves, or several short ones in a row."""
    found: set[int] = set()
    row: list[int] = []

    def judge() -> None:
        entries = {at: lowered[at].split() for at in row}
        in_menu = {at: sum(word in MENU_WORDS for word in words) for at, words in entries.items()}
        n_words = sum(map(len, entries.values()))
        if n_words >= 3 and 2 * sum(in_menu.values()) >= n_words:
            found.update(at for at in row if in_menu[at])
        row.clear()

    for at, words in enumerate(lines):
        if not words:
            continue
        open_end = len(words) <= _LONG_MENU and words[-1][-1] not in _SENTENCE_ENDS
        if row and not (open_end and len(words) <= _SHORT_LINE):
            judge()
        if open_end:
            row.append(at)
            if len(words) > _SHORT_LINE:
                judge()
    judge()
    return found


def failing_lines(text: bytes, lines: list[list[bytes]]) -> set[int]:
    """The lines of a text, given by their words too, that fail a rule."""
    whole = text.decode("utf-8", "replace").lower().encode()
    lowered = whole.split(b"\n")
    found = _menus(lines, lowered)
    notices = [notice for notice in NOTICES if notice in whole]
    doubled = any(double in text for double in _DOUBLES)
    raw = text.split(b"\n") if doubled else []
    for at, words in enumerate(lines):
        if len(words) >= 4:
            if doubled and 2 * len(DOUBLED.findall(raw[at])) >= len(words):
                found.add(at)
            elif not SEPARATORS.isdisjoint(words) and 4 * _separators(words) >= len(words) and not _is_table_row(at, lines):
                found.add(at)
        if notices and words:
            n_notice_words = sum(lowered[at].count(notice) * len(notice.split()) for notice in notices)
            if 8 * n_notice_words >= len(words):
                found.add(at)
    return found


def _clean_lines(text: bytes) -> tuple[bytes | None, int, int]:
    """The lines that pass, joined, or None if all do; their number of words; lines equal to an earlier one."""
    lines = text.split(b"\n")
    words = [line.split() for line in lines]
    written = [line for line, found in zip(lines, words, strict=True) if found]
    failed = failing_lines(text, words)
    n_kept = sum(len(found) for at, found in enumerate(words) if at not in failed)
    cleaned = b"\n".join(line for at, line in enumerate(lines) if at not in failed) if failed else None
    return cleaned, n_kept, len(written) - len(set(written))


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])


def _repeated_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text, its words inside runs of three words that occur twice or more in it."""
    runs, first_run = W.hash_shingles(hashes, first, 3)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first_run))
    key = W.mix(runs + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, which, times = np.unique(key, return_inverse=True, return_counts=True)
    twice = np.flatnonzero(times[which] > 1)
    at = twice - first_run[text[twice]] + first[text[twice]]
    covered = np.zeros(len(hashes) + 2, dtype=bool)
    for step in range(3):
        covered[at + step] = True
    return _sums(covered[: len(hashes)], first)


def judge(texts: pa.Array) -> pa.Array:
    """One report for each text; see `quality_report`."""
    columns: dict[str, list] = {field.name: [] for field in REPORT}
    for _, data, bounds in W.slices(texts):
        words = W.find_words(data, bounds, W.BETWEEN_SPACES)
        n_words = np.diff(words.first)
        repeats = _repeated_words(W.hash_words(data, words, fold_case=False), words.first)
        raw = data.tobytes()
        cleaned = [_clean_lines(raw[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEATED_PERCENT * n_words)
        share = np.array([n for _, n, _ in cleaned]) / np.maximum(n_words, 1)
        for name, values in (
            ("n_words", n_words),
            ("word_chars", _sums(W.BETWEEN_SPACES[data] & _CHARACTERS[data], bounds)),
            ("n_symbols", _sums(_SYMBOLS[data], bounds)),
            ("n_dup_lines", [repeated for _, _, repeated in cleaned]),
            ("n_repeat_words", repeats),
            ("base_failed", failed),
            ("kept_share", share),
            ("kept", ~failed & (share >= MIN_KEPT_SHARE)),
            ("clean_text", [None if text is None else text.decode("utf-8", "replace") for text, _, _ in cleaned]),
        ):
            columns[name].extend(values)
    return pa.StructArray.from_arrays([pa.array(columns[f.name], f.type) for f in REPORT], fields=list(REPORT))


def quality_report(text: Column) -> Column:
    """Judge each text: counts, whether it is kept, and the text of the lines that pass.

    Fields: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept_share, kept, clean_text. Null and empty texts have no
    word, so they fail, and stay as they are. Every row is judged by itself: repeated rows get equal
    reports, and no other column matters.
    """
    # Python returns only the texts that it changed.
    report = F.arrow_udf(judge, _SCHEMA)(text)
    return report.withField("clean_text", F.coalesce(report["clean_text"], text))
