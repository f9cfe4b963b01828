"""PII patterns and the labeling functions that vote on their matches.

Each labeler returns 1 (PII), -1 (not PII) or 0 (abstain), based on the candidate's ``value`` and a short context
window ``before`` and ``after`` it.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    conv,
    forall,
    get,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    split,
    transform,
    try_element_at,
    when,
)

from staygauge.llm.words import extract_all_matches, array_sum

LABELERS = (
    "format",
    "head_gazetteer",
    "tail_gazetteer",
    "context_before",
    "context_after",
)

# Gazetteers: lowercase lists of common names and other terms.
GIVEN_NAMES = """
    alice andrew anna barbara carlos carmen charles claire daniel david elizabeth emily emma francisco hans james jane
    javier jean jennifer john jose josé joseph juan julia jürgen klaus laura linda lucas lukas manuel maria marie
    maría mary michael michel nicolas patricia paul peter pierre richard robert sabine sarah sophie susan thomas
    ursula william wolfgang"""
SURNAMES = """
    anderson becker bernard brown davis doe dubois durand fernández fischer garcia garcía gonzález hoffmann jackson
    johnson jones lopez lópez martin martínez meyer miller moore moreau müller petit rodríguez schmidt schneider smith
    sánchez taylor thompson wagner weber williams wilson"""
PLACE_PREFIXES = "east fort las le los new north saint san santa south the united west"
ORGANISATION_WORDS = "avenue bank city college commons company foundation inc institute license park street university"
STREET_WORDS = "alley ave avenue blvd boulevard court drive lane place rd road square street terrace way"
ROLE_MAILBOXES = "abuse admin help info no noreply postmaster sales support webmaster"
MAIL_DOMAIN_ENDINGS = "com de edu es fr net org uk"
RESERVED_DOMAIN_ENDINGS = "example invalid local localhost test"
UNROUTED_NETWORKS = "0 10 127 255"
DIAL_CODES = "1 7 31 32 33 34 39 41 43 44 49 52 55 61 81 86 91"
IBAN_COUNTRIES = "at be ch de dk es fi fr gb ie it lu nl no pl pt se"

# Context cues: words that typically precede or follow PII, and words that indicate a false positive.
MAIL_CUES = "contact correo courriel email kontakt mail write"
PHONE_CUES = "call cell fax mobile phone tel telefon telephone teléfono téléphone"
CARD_CUES = "amex card carte credit debit kreditkarte mastercard tarjeta visa"
NETWORK_CUES = "address client host ip login"
NATIONAL_ID_CUES = "social ssn taxpayer"
BANK_CUES = "account bank compte cuenta iban konto transfer"
BIRTH_CUES = "birth birthday born dob geboren nacido nacida naissance"
ADDRESS_CUES = "address deliver live lives living resides ship"
NAME_CUES = (
    "dear dr frau herr madame monsieur mr mrs ms name prof regards señor señora signed"
)
SPEECH_VERBS = "asked replied said says told wrote"
REFERENCE_WORDS = (
    "build invoice isbn order part release section serial sku ticket tracking version"
)
UNIT_WORDS = "bytes eur items kg km units usd"


class Lexicon(NamedTuple):
    """Whitespace-separated words that trigger a positive (``pro``) or negative (``contra``) vote."""

    pro: str = ""
    contra: str = ""


class PiiPattern(NamedTuple):
    """Detection rules for one format of a given ``kind`` of PII.

    ``pattern`` extracts candidates from texts that match the cheaper ``hint`` prefilter. ``well_formed`` validates
    the format and returns true, false, or null if inconclusive. If ``certain`` is set, well-formed candidates are
    always reported. ``prior`` is the prior probability that a candidate is PII. The ``head`` and ``tail`` lexicons
    apply to the candidate's first and last word, and ``before`` and ``after`` to its context. For candidates that are
    potentially overlapping word pairs, ``run`` matches the whole word sequence and ``pattern`` is tested on each
    adjacent pair.
    """

    kind: str
    hint: str
    pattern: str
    well_formed: Callable[[Column], Column]
    prior: float
    certain: bool = False
    head: Lexicon = Lexicon()
    tail: Lexicon = Lexicon()
    before: Lexicon = Lexicon()
    after: Lexicon = Lexicon(contra=UNIT_WORDS)
    run: str | None = None


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    """Check that the value has 14 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = array_sum(
        transform(extract_all_matches(reverse(value), "[0-9]"), luhn_term)
    )
    return length(_extract_digits(value)).between(14, 19) & (checksum % 10 == 0)


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_iban(value: Column) -> Column:
    """Validate the IBAN checksum: move the first four characters to the end, map A-Z to 10-35, check mod 97 is 1."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    return (
        aggregate(
            extract_all_matches(regexp_replace(value, "^(.{4})(.*)", "$2$1"), r"\w"),
            lit(0),
            update_remainder,
        )
        == 1
    )


def _reject_if_matches(regex: str) -> Callable[[Column], Column]:
    return lambda value: when(value.rlike(regex), False)


# Quantifiers are possessive, and matching starts only at the beginning of a run or the end of the previous match. This
# gives the same matches as the naive patterns, in linear time and without deep recursion on very long runs.
PII_PATTERNS = (
    PiiPattern(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        prior=0.7,
        certain=True,
        head=Lexicon(GIVEN_NAMES, ROLE_MAILBOXES),
        tail=Lexicon(MAIL_DOMAIN_ENDINGS, RESERVED_DOMAIN_ENDINGS),
        before=Lexicon(MAIL_CUES),
    ),
    PiiPattern(
        "ip",
        "[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip_address,
        prior=0.3,
        certain=True,
        head=Lexicon(contra=UNROUTED_NETWORKS),
        before=Lexicon(NETWORK_CUES, REFERENCE_WORDS),
    ),
    PiiPattern(
        "card",
        "[0-9]",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        _is_card_number,
        prior=0.3,
        certain=True,
        before=Lexicon(CARD_CUES, REFERENCE_WORDS),
    ),
    PiiPattern(
        "phone",
        "[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(10, 15),
        prior=0.3,
        certain=True,
        head=Lexicon(DIAL_CODES),
        before=Lexicon(PHONE_CUES, REFERENCE_WORDS),
    ),
    PiiPattern(
        "local_phone",
        "[0-9]",
        r"(?<![\w.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        lambda value: _extract_digits(value).rlike("^[2-9]..[2-9]"),
        prior=0.3,
        before=Lexicon(PHONE_CUES, REFERENCE_WORDS),
    ),
    PiiPattern(
        "masked_email",
        r"[\[(]at[\])]",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        lambda value: value.rlike("[A-Za-z]{2}$"),
        prior=0.5,
        head=Lexicon(GIVEN_NAMES, ROLE_MAILBOXES),
        tail=Lexicon(MAIL_DOMAIN_ENDINGS, RESERVED_DOMAIN_ENDINGS),
        before=Lexicon(MAIL_CUES),
    ),
    PiiPattern(
        "national_id",
        "[0-9]",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        lambda value: ~value.rlike("^(000|666|9)|-00-|0000$"),
        prior=0.3,
        before=Lexicon(NATIONAL_ID_CUES, REFERENCE_WORDS),
    ),
    PiiPattern(
        "iban",
        "[0-9]",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
        _is_iban,
        prior=0.3,
        head=Lexicon(IBAN_COUNTRIES),
        before=Lexicon(BANK_CUES, REFERENCE_WORDS),
    ),
    PiiPattern(
        "birth_date",
        "[0-9]",
        r"(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![\w/-])",
        _reject_if_matches(r"^(?!.*(19|20)[0-9]{2})"),
        prior=0.3,
        before=Lexicon(BIRTH_CUES, REFERENCE_WORDS),
    ),
    PiiPattern(
        "address",
        "[0-9]",
        r"(?<![\w.-])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}",
        _reject_if_matches("^0"),
        prior=0.3,
        tail=Lexicon(STREET_WORDS),
        before=Lexicon(ADDRESS_CUES, REFERENCE_WORDS),
    ),
    PiiPattern(
        "name",
        r"\p{Lu}",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?<!Dear|Dr|Frau|Herr|Madame|Monsieur|Mrs?|Ms|Señora?) \p{Lu}\p{Ll}++(?!\p{L})",
        _reject_if_matches(r"^(\S++) \1$"),
        prior=0.1,
        head=Lexicon(GIVEN_NAMES, PLACE_PREFIXES),
        tail=Lexicon(SURNAMES, ORGANISATION_WORDS),
        before=Lexicon(NAME_CUES),
        after=Lexicon(SPEECH_VERBS, ORGANISATION_WORDS),
        run=r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?: \p{Lu}\p{Ll}++(?!\p{L}))++",
    ),
)

_CUE_WORDS_BEFORE = 3


def _lexicon_vote(words: list[Column], lexicon: Lexicon) -> Column:
    """Return the vote for the first of ``words`` (ordered nearest first) found in the lexicon, or 0 if none is."""
    votes = (
        when(word.isin(lexicon.pro.split()), 1).when(
            word.isin(lexicon.contra.split()), -1
        )
        for word in words
    )
    return coalesce(*votes, lit(0))


def tokenize_for_labeling(text: Column) -> Column:
    """Split text into lowercase alphabetic tokens and numeric tokens for gazetteer and context cue lookups."""
    return extract_all_matches(lower(text), r"\p{L}+|[0-9]+")


def votes(
    pattern: PiiPattern,
    well_formed: Column,
    words: Column,
    before: Column,
    after: Column,
) -> Column:
    """Return an array of votes in ``LABELERS`` order.

    ``words``, ``before`` and ``after`` are the ``tokenize_for_labeling`` output for the candidate and its context.
    """
    preceding = [
        try_element_at(before, lit(-offset))
        for offset in range(1, _CUE_WORDS_BEFORE + 1)
    ]
    return array(
        when(well_formed, 1).when(~well_formed, -1).otherwise(0),
        _lexicon_vote([get(words, 0)], pattern.head),
        _lexicon_vote([try_element_at(words, lit(-1))], pattern.tail),
        _lexicon_vote(preceding, pattern.before),
        _lexicon_vote([get(after, 0)], pattern.after),
    )
