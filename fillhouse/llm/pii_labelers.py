"""PII kinds, their candidate span patterns, and the weak labelers that vote on the candidates.

All patterns run in linear time and constant stack space, so a very long word or number cannot stall a task.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    conv,
    forall,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from fillhouse.llm.arrays import let, prefix_scan

_CONTEXT_CHARS = 40

# Common given names and surnames in English, French, German and Spanish, followed by other languages.
_GIVEN_NAMES = """
    James John Robert Michael William David Richard Joseph Thomas Charles Daniel Peter Paul Mary Patricia Jennifer
    Linda Elizabeth Barbara Susan Jessica Sarah Karen Emily Emma Alice Jane Jean Pierre Jacques Michel Nicolas Marie
    Sophie Camille Isabelle Hans Klaus Stefan Andreas Wolfgang Ursula Monika Sabine Anna José Juan Carlos Luis Miguel
    Javier María Maria Carmen Lucía Laura Mohammed Ahmed Fatima Wei Priya Raj Ivan Olga Hiroshi
""".split()
_SURNAMES = """
    Smith Johnson Williams Jones Miller Davis Wilson Taylor Anderson Thompson Dubois Durand Moreau Lefebvre Dupont
    Müller Schmidt Schneider Fischer Weber Wagner García Garcia Rodríguez Martínez López González Fernández Sánchez
    Wang Zhang Nguyen Kumar Singh Patel Khan Ivanov Tanaka Silva Rossi
""".split()
# Honorifics, then other capitalised words that can precede a name without being part of it.
_TITLES = "Mr Mrs Ms Miss Dr Prof Mme Mlle Herr Frau Sr Sra Señor Señora".split()
_LEAD_IN_WORDS = "The Dear Hello Hi Contact Call Ask Email From To By With And For Thanks Regards Patient".split()
# Street types: suffixes in English, prefixes in French and Spanish.
_STREET_SUFFIXES = (
    "Street St Avenue Ave Road Rd Boulevard Blvd Lane Drive Court Way Place".split()
)
_STREET_PREFIXES = "rue Rue avenue boulevard Calle calle Avenida".split()


def _any_of(words: list[str]) -> str:
    return f"(?:{'|'.join(words)})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_ipv4(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_valid_card_number(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, i: Column) -> Column:
        return (
            when(i % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    weighted_digits = transform(
        split(reverse(_extract_digits(value)), ""), apply_luhn_weight
    )
    passes_luhn = (
        aggregate(weighted_digits, lit(0), lambda acc, digit: acc + digit) % 10 == 0
    )
    return when(length(_extract_digits(value)) <= 19, passes_luhn).otherwise(False)


def _is_valid_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    rotated = regexp_replace(translate(value, " ", ""), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_mod97) == 1


def _make_regex_validator(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    Candidates are the leftmost matches of `pattern` in texts that match the `telltale` prefilter. The regex labeler
    votes with the result of `valid` and abstains on null. The gazetteer votes for values matching `known` and against
    those matching `public`. The context labeler votes for candidates that closely follow one of the `cues`.
    """

    name: str
    pattern: str
    telltale: str
    valid: Callable[[Column], Column]
    cues: str = ""
    known: str = ""
    public: str = ""


_NAME_WORD_PATTERN = r"\p{Lu}\p{Ll}++(?:[-']?\p{Lu}\p{Ll}++)?+"
_NON_NAME_PATTERN = _any_of(_TITLES + _LEAD_IN_WORDS) + " "
_BEFORE_NAME_PATTERN = rf"(?!{_any_of(_GIVEN_NAMES)} ){_NAME_WORD_PATTERN} {_any_of(_GIVEN_NAMES)} \p{{Lu}}"
_PHONE_CUES = "phone|tel|telephone|téléphone|telefon|teléfono|mobile|cell|fax|call"
_CARD_PATTERN = (
    r"(?:[0-9]{13,19}+|(?<!-)[0-9]{4}(?:(?: [0-9]{4}){3}|(?:-[0-9]{4}){3}))(?![0-9])"
)
# Issuer prefixes and number lengths of the major card networks.
_CARD_ISSUER_PATTERN = (
    "(?:(?:4[0-9]|5[1-5]|6[05])(?:[ -]?[0-9]){14}|3[47](?:[ -]?[0-9]){13})$"
)

# Valid matches of these kinds are always PII, regardless of labeler votes.
BASE_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: lit(True),
    ),
    PiiKind(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", "[0-9]", _is_valid_ipv4
    ),
    PiiKind("card", r"[0-9](?:[\x20-]?[0-9]){11,}+", "[0-9]", _is_valid_card_number),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "[0-9]",
        lambda v: length(_extract_digits(v)).between(9, 15),
    ),
)

# Matches of these kinds are only candidates, to be scored by the labelers and the classifier.
LEARNED_KINDS = (
    PiiKind(
        "name",
        rf"(?<!\p{{L}})(?=\p{{Lu}}\p{{Ll}})(?:{_any_of(_TITLES)}\.? {_NAME_WORD_PATTERN}(?: {_NAME_WORD_PATTERN})?"
        rf"|(?={_NAME_WORD_PATTERN} \p{{Lu}})(?!{_NON_NAME_PATTERN}|{_BEFORE_NAME_PATTERN}){_NAME_WORD_PATTERN}(?: \p{{Lu}}\.)?(?: {_NAME_WORD_PATTERN}){{1,2}})",
        rf"\p{{Lu}}(?:\p{{Ll}}++ \p{{Lu}}|\p{{Ll}}{{1,5}}+(?<={_any_of(_TITLES)})\. )",
        lambda value: when(value.rlike(r"^(\S+) \1\b"), False).when(
            value.rlike(rf"^{_any_of(_TITLES)}\.? "), True
        ),
        cues="name|named|dear|signed|regards|sincerely|patient|customer|author|contact|nom|appelle|heiße|nombre|llamo",
        known=rf"(?:^| ){_any_of(_GIVEN_NAMES)} | {_any_of(_SURNAMES)}$",
        public=r"^(?:New|San|Saint|North|South|East|West|United|General|National) | (?:Inc|Ltd|Company|University"
        rf"|School|Hospital|Foundation|License|Software|City|County|River|Park|{_any_of(_STREET_SUFFIXES)})\b",
    ),
    PiiKind(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+]|\+[0-9]{1,3}[ .-]?\(?|[0-9][.-])"
        r"(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|0[1-9](?:[ .][0-9]{2}){4}"
        r"|0[1-9][0-9]{1,3}[ /-][0-9]{3,4} ?[0-9]{3,4})(?![.-]?[0-9])",
        "[0-9]",
        _make_regex_validator(r"^(?:\(?[2-9][0-9]{2}\W+[2-9]|0)"),
        cues=_PHONE_CUES,
        public=r"^\(?8(?:00|33|44|55|66|77|88)\W",
    ),
    PiiKind(
        "account_number",
        r"[0-9](?<![0-9][ -]?[0-9])(?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
        "[0-9]",
        lambda value: when(value.rlike("^[0-9]{4}(?:[ -][0-9]{4}){3}$"), True),
        cues="card|visa|mastercard|amex|account|acct|carte|compte|karte|konto|tarjeta|cuenta",
        # One in six unformatted numbers has an issuer prefix by chance, so also require grouped digits.
        known=f"^(?=[0-9]{{4}}[ -]){_CARD_ISSUER_PATTERN}",
        public="^97[89](?:[ -]?[0-9]){10}$|^1[5-9][0-9]{11}$",
    ),
    # A base pattern can greedily consume an adjacent number, such as a card's expiry date, and then fail validation.
    PiiKind(
        "run_on_card",
        rf"(?=[0-9]{{4}})(?<![0-9]|[0-9]\.)(?:(?<=[0-9][ -]){_CARD_PATTERN}|{_CARD_PATTERN}(?=[ -][0-9]))",
        "[0-9]",
        _is_valid_card_number,
        cues="card|visa|mastercard|amex|carte|karte|tarjeta",
        public=f"^(?!{_CARD_ISSUER_PATTERN})",
    ),
    PiiKind(
        "run_on_phone",
        r"\+(?=(?:[ ().-]*+[0-9]){16})[0-9](?:[ ().-]{0,2}+[0-9]){10,14}?(?=\.? )",
        "[0-9]",
        _make_regex_validator(r"^\+[1-9]"),
        cues=_PHONE_CUES,
    ),
    PiiKind(
        "national_id",
        r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        "[0-9]",
        _make_regex_validator("^(?!000|666|9)...-(?!00)..-(?!0000)"),
        cues="ssn|social security|national id|tax id|taxpayer",
    ),
    PiiKind(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?<![A-Za-z0-9].{4})(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        "[0-9]",
        _is_valid_iban,
        cues="iban|account|bank|transfer|compte|konto|cuenta",
        known="^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)",
    ),
    PiiKind(
        "street_address",
        rf"[0-9](?<![0-9]{{2}})[0-9]{{0,4}},? (?:(?:{_NAME_WORD_PATTERN} ){{1,3}}{_any_of(_STREET_SUFFIXES)}\b"
        rf"|{_any_of(_STREET_PREFIXES)}(?: (?:de|du|des|del|la))*+(?: {_NAME_WORD_PATTERN}){{1,3}})",
        "[0-9]",
        lambda value: when(value.rlike("^0"), False),
        cues="address|lives? at|living at|resides? at|ship to|deliver to|adresse|habite|dirección",
        known=r"(?i)\b(?:street|avenue|road|boulevard|lane|rue|calle|avenida)\b",
    ),
    PiiKind(
        "birth_date",
        r"[0-9](?<![0-9./-][0-9])(?:[0-9]?[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2}|[0-9]{3}-[01][0-9]-[0-3][0-9])\b",
        "[0-9]",
        lambda value: when(value.rlike(r"\b(?:00|3[2-9]|[4-9][0-9])\b"), False),
        cues="born|birth|birthday|dob|née?|naissance|geboren|geburtsdatum|nacid[oa]|nacimiento",
    ),
    PiiKind(
        "secret",
        r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{20,}+={0,2}",
        "[0-9]",
        lambda value: when(
            value.rlike("^[^A-Za-z]*$|^/|[a-z]{4}[/_-][a-z]{4,}[/_-][a-z]{4,}[/_-]"),
            False,
        ),
        cues="token|secret|password|passwd|pwd|key|apikey|bearer|credentials?|passwort|contraseña",
        known="^(?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|eyJ)",
    ),
)

KINDS = BASE_KINDS + LEARNED_KINDS
LABELERS = ("format", "boundary", "gazetteer", "context_before", "context_after")

# Context cues: preceding words that indicate a non-PII value, and following words that suggest a person or non-person.
_NEGATIVE_CUES = "version|isbn|issn|doi|order|invoice|sku|serial|tracking|commit|sha1?|sha256|md5|checksum|hash|uuid"
_PERSON_CUES_AFTER = "said|says|wrote|was born|lives|died|aged"
_NON_PERSON_CUES_AFTER = (
    "bytes|items|units|times|years|km|kg|ms|edition|award|theorem|algorithm"
)


def find_candidates(text: Column, kinds: tuple[PiiKind, ...]) -> Column:
    """Return an array of matches: `kind` (index into `KINDS`), `start`, `end`, `value` and `before`/`after` context."""
    groups = []
    for prefilter in dict.fromkeys(kind.telltale for kind in kinds):
        matches = concat(
            *(_find_matches(text, kind) for kind in kinds if kind.telltale == prefilter)
        )
        groups.append(when(text.rlike(prefilter), matches).otherwise(array()))
    return concat(*groups)


def is_base_span(candidate: Column) -> Column:
    return coalesce(
        _dispatch_by_kind(
            candidate, BASE_KINDS, lambda kind: kind.valid(candidate["value"])
        ),
        lit(False),
    )


def is_open(candidate: Column) -> Column:
    """Check whether a candidate of a learned kind needs classification. Valid card numbers are already base spans."""
    is_account_number = candidate["kind"] == [kind.name for kind in KINDS].index(
        "account_number"
    )
    return when(
        is_account_number, ~_is_valid_card_number(candidate["value"])
    ).otherwise(True)


def apply_labelers(candidate: Column) -> Column:
    """Return the votes on a candidate of a learned kind, in `LABELERS` order: 1 (PII), -1 (not PII) or 0 (abstain)."""
    value = candidate["value"]
    before = candidate["before"]
    after = candidate["after"]

    def check_gazetteer(kind: PiiKind) -> Column:
        return _resolve_vote(
            *(
                value.rlike(pattern) if pattern else lit(False)
                for pattern in (kind.known, kind.public)
            )
        )

    def preceded_by(words: str) -> Column:
        return before.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{words})(?:[^\p{{L}}\n]+\p{{L}}+){{0,2}}[^\p{{L}}]*$"
        )

    votes = [
        _dispatch_by_kind(candidate, LEARNED_KINDS, lambda kind: kind.valid(value)),
        when(
            before.rlike(r"(?:[\p{L}\p{N}/]|\p{L}\.)\z")
            | after.rlike(r"^(?:[\p{L}\p{N}/@]|\.\p{Ll})"),
            False,
        ),
        _dispatch_by_kind(candidate, LEARNED_KINDS, check_gazetteer),
        _resolve_vote(
            _dispatch_by_kind(
                candidate, LEARNED_KINDS, lambda kind: preceded_by(kind.cues)
            ),
            preceded_by(_NEGATIVE_CUES),
        ),
        _resolve_vote(
            after.rlike(rf"^,? (?:{_PERSON_CUES_AFTER})\b"),
            after.rlike(rf"^ (?:{_NON_PERSON_CUES_AFTER})\b"),
        ),
    ]
    return array(*(coalesce(2 * vote.cast("int") - 1, lit(0)) for vote in votes))


def _resolve_vote(positive: Column, negative: Column) -> Column:
    return when(negative, False).when(positive, True)


def _dispatch_by_kind(
    candidate: Column,
    kinds: tuple[PiiKind, ...],
    build_expr: Callable[[PiiKind], Column],
) -> Column:
    case_expr = F
    for kind in kinds:
        case_expr = case_expr.when(
            candidate["kind"] == KINDS.index(kind), build_expr(kind)
        )
    return case_expr


def _find_matches(text: Column, kind: PiiKind) -> Column:
    """Find a kind's matches. Spark does not report match offsets, so derive them by summing match and gap lengths."""

    def build_candidates(values: Column, gaps: Column) -> Column:
        def to_struct(value: Column, i: Column, end: Column) -> Column:
            return struct(
                lit(KINDS.index(kind)).alias("kind"),
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
                right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
            )

        strides = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return let(
            prefix_scan(strides),
            lambda ends: transform(values, lambda v, i: to_struct(v, i, ends[i + 1])),
        )

    def build_candidates_or_empty(values: Column) -> Column:
        candidates = let(
            split(text, kind.pattern), lambda gaps: build_candidates(values, gaps)
        )
        return when(size(values) > 0, candidates).otherwise(array())

    return let(
        regexp_extract_all(text, lit(kind.pattern), 0), build_candidates_or_empty
    )
