"""Candidate PII patterns and the weak labelers that vote on their matches.

Patterns are Java regular expressions. They use possessive quantifiers and match only from the start
of a run, so a megabyte of letters or digits is scanned in linear time without overflowing the stack.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prior reliability of each labeler: the fraction of its votes assumed correct before seeing any data.
LABELER_PRIORS = {"checksum": 0.97, "shape": 0.8, "gazetteer": 0.75, "context": 0.88}

# Gazetteers: common names, institution keywords, email providers and issuer prefixes.
GIVEN_NAMES = """Alice Andrea Andreas Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David Elena
    Elizabeth Emily Emma Francisco François Hans Isabel Jacques James Jane Javier Jean Jennifer Jessica John José
    Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lucía Luis Manuel Maria Marie María Mary Michael Michel Mohammed
    Monika Nathalie Nicolas Patricia Paul Pedro Peter Pierre Priya Richard Robert Sabine Sarah Sophie Stefan Susan
    Thomas Ursula Wei William Wolfgang"""
SURNAMES = """Anderson Becker Bernard Brown Chen Davis Doe Dubois Dupont Durand Fernández Fischer Garcia García
    González Hoffmann Johnson Jones Khan Kim Lefebvre López Martin Martínez Meyer Miller Moreau Müller Nguyen Patel
    Pérez Rodríguez Sánchez Schmidt Schneider Singh Smith Taylor Wagner Wang Weber Williams Wilson"""
INSTITUTIONS = """Agency Association Avenue Bank City College Commons Company Corporation Council County Foundation
    Group Hotel Inc Institute Kingdom License Ltd Museum Public Republic River Road School States Street University"""
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud mail orange outlook proton protonmail web yahoo yandex"
CARD_PREFIXES = "4 51 52 53 54 55 22 23 24 25 26 27 34 35 37 6011 62 65"
KEY_PREFIXES = "AKIA ASIA AIza ghp_ gho_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-"
CALLING_CODES = "1 7 20 27 31 32 33 34 39 41 43 44 46 48 49 52 54 55 61 81 82 86 91"
BANK_COUNTRIES = "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE"
STREET_TYPES = "Street St Avenue Ave Road Rd Lane Ln Boulevard Blvd Drive"

# Context keywords that typically precede a value, in English, German, French and Spanish.
PERSON_CUES = "Mr Mrs Ms Dr Prof Dear Contact Name Named Signed Regards Herr Frau Monsieur Madame Señor Señora"
MAIL_CUES = "email e-mail mail mailto contact write courriel correo"
PHONE_CUES = "phone tel telephone mobile cell fax call telefon téléphone teléfono"
CARD_CUES = "card visa mastercard amex kreditkarte carte tarjeta"
HOST_CUES = "ip address host server client login adresse dirección"
SECRET_CUES = (
    "password passwd pwd secret token key apikey bearer passwort passe contraseña"
)
NUMBER_CUES = (
    "version release build section order invoice isbn serial tracking item sku"
)
DIGEST_CUES = "commit sha sha1 sha256 md5 checksum digest hash revision uuid"


@dataclass(frozen=True)
class VoteRule:
    """Regex labeling function: votes -1 if `against` matches, else 1 if `favour` matches, else 0 (abstain)."""

    favour: str | None = None
    against: str | None = None

    def on(self, text: Column) -> Column:
        vote = (
            F.when(text.rlike(self.favour), 1).otherwise(0) if self.favour else F.lit(0)
        )
        return (
            F.when(text.rlike(self.against), -1).otherwise(vote)
            if self.against
            else vote
        )


@dataclass(frozen=True)
class SpanFinder:
    """Generates candidate spans of one `kind` by matching `pattern` in texts that pass any prefilter in `clues`.

    `checksum`, `shape` and `gazetteer` vote on the matched value, and `context` on the preceding text.
    A match from a `base` finder that passes the checksum is treated as PII regardless of the other votes.
    """

    kind: str
    pattern: str
    clues: tuple[str, ...]
    base: bool = False
    checksum: Callable[[Column], Column] | None = None
    shape: VoteRule = VoteRule()
    gazetteer: VoteRule = VoteRule()
    context: VoteRule = VoteRule()

    def votes(self, match: Column) -> Column:
        """Return the array of labeler votes for a located match, in `LABELER_PRIORS` order."""
        value = match["value"]
        checksum_vote = (
            F.when(self.checksum(value), 1).otherwise(-1) if self.checksum else F.lit(0)
        )
        return F.array(
            checksum_vote,
            self.shape.on(value),
            self.gazetteer.on(value),
            self.context.on(match["before"]),
        )


# Cheap checks, evaluated once per text, that let most texts skip most patterns.
PREFILTERS: dict[str, Callable[[Column], Column]] = {
    "digit": lambda text: text.rlike("[0-9]"),
    "at_sign": lambda text: text.contains("@"),
    "spelled_at": lambda text: text.contains("at]") | text.contains("at)"),
    "assignment": lambda text: text.contains("=") | text.contains(":"),
    "access_key": lambda text: text.contains("AKIA"),
    "capitals": lambda text: text.rlike(r"\p{Lu}\p{Ll}++ \p{Lu}\p{Ll}"),
}


def _build_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _build_cue_pattern(cues: str) -> str:
    """Build a regex for text that ends with a cue, up to two filler words and optional punctuation."""
    fillers = _build_alternation("number no is was me us to at on")
    return rf"(?iu)(?<!\p{{L}}){_build_alternation(cues)}(?:[ _]{fillers}){{0,2}}[^\p{{L}}\p{{N}}]{{0,6}}\z"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike(r"\A0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})\z"),
    )


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), weight_digit)
    total = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.length(_extract_digits(value)).between(13, 19) & (total % 10 == 0)


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


_LOCAL_PART_PATTERN = "[A-Za-z0-9._%+-]"
_CAPITALIZED_WORD_PATTERN = r"\p{Lu}\p{Ll}++"
_MAIL_VOTES = {
    "gazetteer": VoteRule(rf"(?i)[@\]) ]{_build_alternation(MAIL_PROVIDERS)}(?![a-z])"),
    "context": VoteRule(_build_cue_pattern(MAIL_CUES)),
}
_SECRET_VOTES = {
    "shape": VoteRule(
        r"\A(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])|\AAKIA[A-Z0-9]{16}\z",
        r"\A\p{L}\p{Ll}*+(?:-[\p{L}0-9]++)*+\W?\z",
    ),
    "gazetteer": VoteRule(rf"\A{_build_alternation(KEY_PREFIXES)}"),
    "context": VoteRule(
        _build_cue_pattern(SECRET_CUES), _build_cue_pattern(DIGEST_CUES)
    ),
}

FINDERS = (
    SpanFinder(
        "email",
        rf"(?:(?<!{_LOCAL_PART_PATTERN})|\G){_LOCAL_PART_PATTERN}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        ("at_sign",),
        base=True,
        shape=VoteRule(r"\.[A-Za-z]{2,}+\z", r"\.(?:png|jpg|gif|[0-9]++)\z"),
        **_MAIL_VOTES,
    ),
    SpanFinder(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        ("digit",),
        base=True,
        checksum=_has_valid_octets,
        shape=VoteRule(against=r"\A[0-9](?:\.[0-9]){3}\z|[0-9]{4}"),
        gazetteer=VoteRule(against=r"\A(?:0|127|255)\."),
        context=VoteRule(
            _build_cue_pattern(HOST_CUES), _build_cue_pattern(NUMBER_CUES)
        ),
    ),
    SpanFinder(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        ("digit",),
        base=True,
        checksum=_passes_luhn,
        shape=VoteRule(r"\A[0-9]{4}(?:[ -][0-9]{4}){3}\z", r"\A(?:.{0,12}\z|.{24})"),
        gazetteer=VoteRule(
            rf"\A{_build_alternation(CARD_PREFIXES)}.{{11}}", r"\A[01789]"
        ),
        context=VoteRule(
            _build_cue_pattern(CARD_CUES), _build_cue_pattern(NUMBER_CUES)
        ),
    ),
    SpanFinder(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        ("digit",),
        base=True,
        checksum=lambda value: F.length(_extract_digits(value)).between(9, 15),
        shape=VoteRule(r"\A\+[0-9]{1,3}[ .-]\(?[0-9].{7}", r"\A.{0,8}\z"),
        gazetteer=VoteRule(rf"\A\+{_build_alternation(CALLING_CODES)}[ (-]"),
        context=VoteRule(
            _build_cue_pattern(PHONE_CUES), _build_cue_pattern(NUMBER_CUES)
        ),
    ),
    SpanFinder(
        "spelled_email",
        rf"(?<!{_LOCAL_PART_PATTERN}){_LOCAL_PART_PATTERN}++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)++",
        ("spelled_at",),
        shape=VoteRule(r"[ .\])][A-Za-z]{2,6}\z"),
        **_MAIL_VOTES,
    ),
    SpanFinder(
        "local_phone",
        r"(?<![\w.+-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,6}){0,3}+(?![\w-]|\.[0-9])",
        ("digit",),
        shape=VoteRule(
            r"\A(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}\z",
            r"\A(?:.{0,7}\z|(?:19|20)[0-9]{2}\D)",
        ),
        context=VoteRule(
            _build_cue_pattern(PHONE_CUES), _build_cue_pattern(NUMBER_CUES)
        ),
    ),
    SpanFinder(
        "national_id",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        ("digit",),
        shape=VoteRule(r"\A[0-8]", r"\A(?:000|666)|-00-|0000\z"),
        context=VoteRule(
            _build_cue_pattern("ssn security taxpayer"), _build_cue_pattern(NUMBER_CUES)
        ),
    ),
    SpanFinder(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?(?!\w)",
        ("digit",),
        checksum=_passes_mod_97,
        gazetteer=VoteRule(rf"\A{_build_alternation(BANK_COUNTRIES)}"),
        context=VoteRule(
            _build_cue_pattern("iban account konto compte cuenta"),
            _build_cue_pattern(NUMBER_CUES),
        ),
    ),
    SpanFinder(
        "secret",
        r"(?<![\w-])(?=AKIA|[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{16,}+",
        ("digit", "access_key"),
        **_SECRET_VOTES,
    ),
    SpanFinder(
        "secret",
        r"""(?<=[=:] ?["']?)[^\s"',;=:/\[][^\s"',;]{5,}+""",
        ("assignment",),
        **_SECRET_VOTES,
    ),
    SpanFinder(
        "address",
        rf"(?<![\w.,-])[0-9]{{1,5}}(?: {_CAPITALIZED_WORD_PATTERN}){{2,4}}+",
        ("digit",),
        gazetteer=VoteRule(
            rf" {_build_alternation(STREET_TYPES)}\b",
            rf"\A(?!.* {_build_alternation(STREET_TYPES)}\b)",
        ),
        context=VoteRule(_build_cue_pattern("address live lives living ship deliver")),
    ),
    SpanFinder(
        "person",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{_build_alternation(PERSON_CUES)} ){_CAPITALIZED_WORD_PATTERN}(?: {_CAPITALIZED_WORD_PATTERN}){{1,2}}+(?!\p{{L}})",
        ("capitals",),
        shape=VoteRule(against=r"(?<!\S)(\S++) \1(?!\S)"),
        gazetteer=VoteRule(
            rf"(?<!\S){_build_alternation(GIVEN_NAMES)} | {_build_alternation(SURNAMES)}\z",
            rf"(?<!\S){_build_alternation(INSTITUTIONS)}(?!\S)",
        ),
        context=VoteRule(_build_cue_pattern(PERSON_CUES), _build_cue_pattern("the in")),
    ),
)
