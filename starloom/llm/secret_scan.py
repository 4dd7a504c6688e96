"""Credentials in texts: fixed patterns, and strings that compression finds new in a sensitive place.

An identifier or an ordinary word resembles the text around it and the words
that programs are made of, so it adds few bytes to their compressed form. A
random key adds almost all of its own length. Candidates that stand behind a
sensitive word are therefore compressed with zstandard, primed with a
dictionary of identifiers and the text before them; those that compression
hardly shortens are reported. A long word that stands nowhere else would look
new too, so for strings without digits the size in a code for the letter pairs
of words counts as well.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from math import log2

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.spans import Span, count_kind, of_kinds, span_list, with_spans
from starloom.sources.tables import read_table

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "novel")

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}+")

#: A word that makes what follows sensitive, and the string that may follow within a few characters.
_SENSITIVE = re.compile(r"(?ai:passphrase|password|passwd|secret|token|api[_-]?key|credential|private[_-]?key|bearer|authorization|signature)")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+")
CONTEXT_CHARS, REACH = 200, 60

#: Words that names in code and settings are made of.
IDENTIFIERS = (
    "abstract access account action address admin algorithm allow application argument array async attribute auth "
    "authorization await backend base64 batch bearer boolean bucket buffer build button cache callback certificate char "
    "class client cluster column command commit component config connection const container content context control cookie "
    "count create credential current data database date debug default delete description destination device digest directory "
    "document domain double element email enable encoding endpoint entity environment error event example exception expires "
    "export extends false field file filter final float folder footer format function gateway global group handler hash "
    "header height hidden history host http identifier image implements import index input instance integer interface "
    "internal item iterator json key label language length level library license limit link list local location log login "
    "manager map master maximum memory message metadata method minimum module name namespace network node null number object "
    "option order output package page parameter parent parser password path pattern payload permission phone pipeline "
    "platform pointer policy port position prefix primary priority private process product profile program project property "
    "protected protocol provider proxy public query queue random range read receive record redirect reference region register "
    "release remote remove request require reset resource response result return role root route row runtime sample schedule "
    "schema scope script search secret section security select sender sequence serial server service session setting signature "
    "size sort source start state static status storage stream string struct submit suffix support switch system table tag "
    "target task template temporary test text thread time timeout timestamp title token tools total trace transaction transfer "
    "trigger true type undefined union unique unit update upload user username utils validate value variable vector version "
    "view visible void volume warning web width window worker write 0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ"
)
#: Words whose letter pairs are those of prose in several languages.
PROSE = (
    "although another because between community consequently development different environmental establishment government "
    "however important independent international knowledge management misunderstanding nevertheless organisation particularly "
    "possibility professional relationship responsibility something straightforward sustainable temperature themselves "
    "throughout traditional understanding university which without wonderful yesterday father mother weather highway friendship "
    "abschnitt arbeitsplatz aufmerksamkeit ausschuss bedeutung beschreibung bundesregierung datenschutz durchschnittlich "
    "entscheidung entwicklung erfahrung forschung freundschaft gesellschaft geschwindigkeit gesundheit grundlage herausforderung "
    "jahrhundert krankenhaus landwirtschaft menschen nachrichten rechtsanwalt schwierigkeiten selbstverwaltung sicherheit "
    "staatsangehoerigkeit unterschied verantwortung versicherung verwaltung vorstellung wahrscheinlich wirtschaft wissenschaft zusammenarbeit zwischen "
    "aujourd appartement automatiquement bibliotheque changement communication connaissance developpement enseignement "
    "environnement gouvernement heureusement investissement malheureusement naturellement nouvelle particulierement pourquoi "
    "quelque renseignement travailleur toujours vraisemblablement "
    "actualmente administracion ayuntamiento comportamiento conocimiento desarrollo empresa entonces establecimiento "
    "funcionamiento investigadores mientras naturaleza necesidad posibilidad siguiente trabajadores universidad verdaderamente "
    "abbastanza amministrazione cittadinanza comunicazione conoscenza generalmente insegnamento probabilmente ragazzi "
    "aanvraag belangrijk bijvoorbeeld gemeenschap gebruikers maatschappij mogelijkheid ontwikkeling overeenkomst samenwerking verzekering "
    "desenvolvimento conhecimento trabalho informacoes"
)
_LETTERS = " abcdefghijklmnopqrstuvwxyz"
#: Bytes that a random letter carries. Behind prose, compression gets close to them, however new the string is.
LETTER_BYTES = log2(26) / 8
#: Compressed bytes that a candidate must add for each of its characters.
NOVEL_FROM = 0.7


class LetterPairs:
    """The size of a string without digits in an ideal code for words: a letter costs what it is rarely seen behind the one before."""

    #: Share of the code that is kept for pairs never seen, and bits to tell separators apart and to change between cases or keep one.
    UNSEEN, SEPARATOR, CHANGE, KEEP = 0.1, 2.0, 3.0, 0.2

    def __init__(self, words: str):
        text = f" {re.sub('[^a-z]+', ' ', words.lower())} "
        pairs, firsts = Counter(zip(text, text[1:])), Counter(text[:-1])
        self._bits = {
            (a, b): -log2((1 - self.UNSEEN) * pairs[a, b] / max(firsts[a], 1) + self.UNSEEN / len(_LETTERS)) for a in _LETTERS for b in _LETTERS
        }

    def bytes(self, string: str) -> float:
        bits, before, upper = 0.0, " ", string[:1].isupper()
        for c in string:
            letter = c.lower() if c.lower() in _LETTERS else " "
            bits += self._bits[before, letter]
            if letter == " ":
                bits += self.SEPARATOR
            else:
                bits += self.KEEP if c.isupper() == upper else self.CHANGE
                upper = c.isupper()
            before = letter
        return bits / 8


class Novelty:
    """Measures what a string adds to the compressed size of the text before it."""

    def __init__(self, dictionary: str = IDENTIFIERS):
        self._pairs = LetterPairs(f"{dictionary.partition(' 0123')[0]} {PROSE}")
        camel = "".join(w.capitalize() for w in dictionary.split())
        primer = zstandard.ZstdCompressionDict(f"{dictionary} {camel}".encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self._compress = zstandard.ZstdCompressor(level=19, dict_data=primer, write_content_size=False).compress

    def of(self, context: str, candidate: str) -> float:
        """Added bytes for each character: near 0 for what was there before, near 1 for random letters and digits."""
        before = context.encode()
        added = len(self._compress(before + candidate.encode())) - len(self._compress(before))
        if not re.search("[0-9]", candidate):
            added = min(added / LETTER_BYTES, self._pairs.bytes(candidate))
        return added / len(candidate)


def secret_finder() -> Callable[[str], list[Span]]:
    novelty = Novelty()

    def find(text: str) -> list[Span]:
        found = [Span("assign", *m.span(), 1.0) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
        found += [Span("access", *m.span(), 1.0) for m in _ACCESS.finditer(text)]
        found += [Span("hex", *m.span(), 1.0) for m in _HEX.finditer(text)]
        base, end = [(s.start, s.end) for s in found], 0
        for word in _SENSITIVE.finditer(text):
            while m := _CANDIDATE.search(text, max(word.end(), end), word.end() + REACH):
                # The search stops at its reach, the candidate goes on to its own end.
                m = _CANDIDATE.match(text, m.start())
                end = m.end()
                if any(a < end and m.start() < b for a, b in base) or not re.search("[A-Za-z]", m[0]):
                    continue
                score = novelty.of(text[max(0, m.start() - CONTEXT_CHARS) : m.start()], m[0])
                if score >= NOVEL_FROM:
                    found.append(Span("novel", m.start(), end, round(min(score, 1.0), 2)))
        return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))

    return find


def secrets(docs: DataFrame, text_col: str = "text", spans_col: str = "secrets") -> DataFrame:
    """``docs`` with the credentials of each text as spans of (kind, start, end, score).

    Kinds: ``assign`` (a value given to a name such as password or token),
    ``access`` (an access key id), ``hex`` (24 or more hexadecimal digits) and
    ``novel`` (an incompressible string behind a sensitive word, outside the
    others). A null or empty text has none. All other columns pass through.
    """
    return with_spans(docs, text_col, spans_col, secret_finder)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and positions of credentials in every document."""
    found = secrets(read_table(spark, tables, "documents", ["doc_id", "text"])).select("doc_id", "secrets")
    return found.select(
        "doc_id",
        *[count_kind("secrets", kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(span_list(of_kinds("secrets", BASE_KINDS)), 256).alias("base_sha256"),
        span_list("secrets").alias("spans"),
    )
