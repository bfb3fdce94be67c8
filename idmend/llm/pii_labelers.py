"""PII entity types, each with a regex that extracts candidate spans and labeling functions that vote on them.

A labeling function reads a span's `value` and the lowercased context `before` and `after` it. It votes 1 for
PII, -1 for not PII, or 0 to abstain. Patterns use possessive quantifiers and match only from the start of a
character run, so they take linear time and avoid stack growth on any input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

LABELERS = ("shape", "check", "gazetteer", "context")

# Gazetteers of common values, which make a span more likely to be real PII, and of known placeholders.
MAIL_PROVIDERS = (
    "aol gmail gmx hotmail icloud orange outlook proton protonmail web yahoo yandex"
)
ROLE_MAILBOXES = "abuse admin contact help info no-reply noreply office postmaster sales support webmaster"
TOP_LEVEL_DOMAINS = "at au be br ca ch com de edu es eu fr gov in info io it jp me mx net nl org ru uk us"
CALLING_CODES = (
    "1 7 20 27 30 31 32 33 34 39 41 43 44 45 46 47 48 49 52 54 55 61 81 82 86 90 91"
)
CARD_ISSUERS = "2[2-7] 3[04-8] 4 5[1-5] 6011 62 64[4-9] 65"
IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE"
TOLL_FREE_CODES = "800 833 844 855 866 877 888"
PRIVATE_NETWORKS = r"0\. 10\. 127\. 169\.254\. 172\.(?:1[6-9]|2[0-9]|3[01])\. 192\.168\. 255\. fe80: 2001:db8:"
SECRET_PLACEHOLDERS = (
    r"changeme example false none null password redacted required secret true x+ \*+"
)
STREET_TYPES = (
    "Ave Avenue Blvd Boulevard Court Ct Dr Drive Lane Ln Place Rd Road St Street Way"
)
TITLES = "dr frau herr madame miss mme monsieur mr mrs ms prof señor señora sr sra"
GIVEN_NAMES = (
    "ahmed alice ana andreas anna antonio barbara carlos carmen charles claire daniel david elizabeth emily emma "
    "hans james jane jean jennifer john jose joseph juan julia karen klaus laura linda luis maria marie mary "
    "michael mohammed patricia paul peter pierre richard robert sarah sophie susan thomas ursula wei william"
)
FAMILY_NAMES = (
    "anderson becker bernard brown chen davis dubois fernandez fischer garcia gonzalez hernandez jackson johnson "
    "jones kim lee lopez martin martinez meyer miller moore moreau müller nguyen patel perez petit rodriguez "
    "sanchez schmidt schneider singh smith taylor thompson wagner wang weber white williams wilson"
)

_LOCAL_PART = "[A-Za-z0-9._%+-]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_AT = r" ?[\[(](?i:at)[\])] ?"
_DOT = r"(?: ?[\[(](?i:dot)[\])] ?|\.)"
_SECRET_NAMES = "(?i:password|passwd|secret|token|api_?key)"
_REFERENCE_NUMBER_KEYWORDS = "invoice isbn item order part serial sku tracking"


@dataclass(frozen=True)
class EntityType:
    """A PII entity type whose candidate spans are the leftmost non-overlapping matches of `pattern`.

    If `rule` is set, it alone decides whether a span is PII, and the votes only affect the score. `needs` is
    a cheap prefilter that must be true for every text that contains a match.
    """

    name: str
    pattern: str
    votes: dict[str, Column]
    rule: Column | None = None
    needs: Column | None = None


def base_entity_types() -> list[EntityType]:
    """Return the rule-based entity types: emails, IPv4 addresses, payment cards and international phone numbers."""
    is_ipv4 = _value_matches(rf"{_OCTET}(?:\.{_OCTET}){{3}}")
    is_card = F.when(
        F.length(_extract_digits()).between(16, 19), _passes_luhn(_extract_digits())
    ).otherwise(False)
    is_phone = F.length(_extract_digits()).between(8, 15)
    return [
        EntityType(
            "email",
            rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
            {
                "shape": _binary_vote(_value_matches(r"[^.].{0,63}@.*\.[a-z]{2,}")),
                "gazetteer": _vote(
                    _value_matches(rf".*@{_regex_alternation(MAIL_PROVIDERS)}\..*"),
                    _value_matches(f"{_regex_alternation(ROLE_MAILBOXES)}@.*"),
                ),
                "context": _vote(
                    _is_preceded_by("contact correo courriel e-mail email mail mailto"),
                    _is_preceded_by("scp ssh"),
                ),
            },
            rule=F.lit(True),
            needs=F.col("text").contains("@"),
        ),
        EntityType(
            "ip",
            r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
            {
                "shape": _binary_vote(~F.col("after").rlike(r"^\.[0-9]")),
                "check": _binary_vote(is_ipv4),
                **_ip_address_votes(),
            },
            rule=is_ipv4,
            needs=F.col("has_digit"),
        ),
        EntityType(
            "card",
            "[0-9](?:[ -]?[0-9]){15,}+",
            {
                "shape": _binary_vote(
                    _value_matches(
                        "[0-9]{16,19}|(?:[0-9]{4}[ -]){3}[0-9]{4}(?:[ -][0-9]{1,3})?"
                    )
                ),
                "check": _binary_vote(is_card),
                "gazetteer": _binary_vote(
                    _extract_digits().rlike(f"^{_regex_alternation(CARD_ISSUERS)}")
                ),
                "context": _vote(
                    _is_preceded_by("card carte karte mastercard tarjeta visa"),
                    _is_preceded_by(_REFERENCE_NUMBER_KEYWORDS),
                ),
            },
            rule=is_card,
            needs=F.col("has_digit"),
        ),
        EntityType(
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            {
                "shape": _vote(
                    F.col("value").rlike("[ (-]"), F.col("before").rlike(r"[0-9]\z")
                ),
                "check": _binary_vote(is_phone),
                "gazetteer": _vote(
                    _extract_digits().rlike(f"^{_regex_alternation(CALLING_CODES)}")
                ),
                "context": _phone_context_vote(),
            },
            rule=is_phone,
            needs=F.col("has_digit"),
        ),
    ]


def learned_entity_types() -> list[EntityType]:
    """Return the entity types that rely on the classifier because their patterns also match non-PII text."""
    has_digit = F.col("has_digit")
    words = F.split(F.lower("value"), " ")
    has_given_name, has_family_name = (
        F.arrays_overlap(words, F.split(F.lit(names), " "))
        for names in (GIVEN_NAMES, FAMILY_NAMES)
    )
    has_title = F.col("before").rlike(
        rf"\b(?:{_regex_alternation(TITLES)}\.?|name is|name:|dear) \z"
    ) | _value_matches(f"{_regex_alternation(TITLES)} .*")
    secret = F.regexp_extract("value", "[:=] ?[\"']?(.*)", 1)
    return [
        EntityType(
            "masked_email",
            rf"(?<![\w.+-])[\w.+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++",
            {
                "shape": _vote(_value_matches(r".*[\[(]dot[\])].*")),
                "gazetteer": _binary_vote(
                    _value_matches(rf".*\b{_regex_alternation(TOP_LEVEL_DOMAINS)}")
                ),
                "context": _vote(
                    _is_preceded_by("contact correo courriel e-mail email mail write")
                ),
            },
            needs=F.col("text").rlike(r"[\[(](?i:at)[\])]"),
        ),
        EntityType(
            "ipv6",
            r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+(?![\w:])",
            {
                "shape": _binary_vote(
                    _value_matches(r"(?:\w+:){7}\w+|[23]\w{3}:(?:\w+:)*(?::\w+)+")
                ),
                **_ip_address_votes(),
            },
            needs=has_digit,
        ),
        EntityType(
            "local_phone",
            r"(?<![\w+.-])(?<![0-9)] )(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?![ .-]?[0-9]|\w)",
            {
                "shape": _vote(
                    _value_matches(
                        r"(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}"
                    )
                ),
                "check": _vote(against=~F.length(_extract_digits()).between(10, 12)),
                "gazetteer": _vote(
                    against=_extract_digits().rlike(
                        f"^{_regex_alternation(TOLL_FREE_CODES)}"
                    )
                ),
                "context": _phone_context_vote(),
            },
            needs=has_digit,
        ),
        EntityType(
            "ssn",
            r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
            {
                "check": _binary_vote(
                    ~_value_matches("(?:000|666|9..)-.*|.*-00-.*|.*-0000")
                ),
                "context": _vote(
                    _is_preceded_by("security ssn taxpayer"),
                    _is_preceded_by(_REFERENCE_NUMBER_KEYWORDS),
                ),
            },
            needs=has_digit,
        ),
        EntityType(
            "iban",
            r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
            {
                "check": _binary_vote(_passes_mod_97(F.replace("value", F.lit(" ")))),
                "gazetteer": _vote(
                    against=~F.col("value").rlike(
                        f"^{_regex_alternation(IBAN_COUNTRIES)}"
                    )
                ),
                "context": _vote(
                    _is_preceded_by("account bank compte cuenta iban konto"),
                    _is_preceded_by(_REFERENCE_NUMBER_KEYWORDS),
                ),
            },
            needs=has_digit,
        ),
        EntityType(
            "credential",
            rf"{_SECRET_NAMES}[\"']? ?[:=] ?[\"']?[^\s\"',;]{{4,}}+",
            {
                "shape": _binary_vote(secret.rlike("[0-9]") & secret.rlike("[A-Za-z]")),
                "check": _vote(F.length(secret) >= 12, secret.rlike(r"^[$<{]|\(")),
                "gazetteer": _vote(
                    against=secret.rlike(
                        rf"(?i)^{_regex_alternation(SECRET_PLACEHOLDERS)}\z"
                    )
                ),
            },
            needs=F.col("text").contains("=") | F.col("text").contains(":"),
        ),
        EntityType(
            "address",
            r"[0-9](?<![\w.,-].)[0-9]{0,4}+(?: \p{Lu}\p{Ll}++){2,4}+",
            {
                "shape": _vote(F.col("after").rlike(r"^\.?, [\p{L} ,]+ [0-9]{5}\b")),
                "gazetteer": _binary_vote(
                    _value_matches(f".* {_regex_alternation(STREET_TYPES)}")
                ),
                "context": _vote(
                    _is_preceded_by("address adresse dirección live lives resides ship")
                ),
            },
            needs=has_digit,
        ),
        EntityType(
            "name",
            r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?: \p{Lu}\p{Ll}++){1,2}+",
            {
                "shape": _vote(
                    against=_value_matches(
                        f".* {_regex_alternation(STREET_TYPES + ' Company Inc Ltd University')}"
                    )
                ),
                "check": _vote(has_given_name & has_family_name),
                "gazetteer": _vote(
                    has_given_name | has_family_name,
                    ~(has_given_name | has_family_name | has_title),
                ),
                "context": _vote(has_title),
            },
        ),
    ]


def _ip_address_votes() -> dict[str, Column]:
    return {
        "gazetteer": _vote(
            against=_value_matches(f"{_regex_alternation(PRIVATE_NETWORKS)}.*")
        ),
        "context": _vote(
            _is_preceded_by("address client host ip login"),
            _is_preceded_by("build release section version"),
        ),
    }


def _phone_context_vote() -> Column:
    return _vote(
        _is_preceded_by("call cell fax mobile phone tel telefon teléfono téléphone"),
        _is_preceded_by(_REFERENCE_NUMBER_KEYWORDS),
    )


def _regex_alternation(entries: str) -> str:
    return f"(?:{'|'.join(entries.split())})"


def _value_matches(pattern: str) -> Column:
    """Check whether the entire `value` matches `pattern`, ignoring case."""
    return F.col("value").rlike(rf"(?iu)^(?:{pattern})\z")


def _is_preceded_by(keywords: str) -> Column:
    return F.col("before").rlike(rf"\b{_regex_alternation(keywords)}\b")


def _extract_digits() -> Column:
    return F.regexp_replace("value", "[^0-9]", "")


def _vote(in_favour: Column | bool = False, against: Column | bool = False) -> Column:
    return F.when(F.lit(against), -1).when(F.lit(in_favour), 1).otherwise(0)


def _binary_vote(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(-1)


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (position % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), weight_digit
    )
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def _passes_mod_97(iban: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        char_value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(char_value > 9, 100).otherwise(10) + char_value) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("."), 0), F.lit(0), update_remainder
        )
        == 1
    )
