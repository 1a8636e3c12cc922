"""SQL expressions that generate candidate PII spans and the features used to score them.

The patterns are written to run in time linear in the text length, even on long runs of digits or letters.
"""

from dataclasses import dataclass

from tallymill.llm.spans import (
    paged_substring_sql,
    let_sql,
    regex_matches_sql,
    split_pages_sql,
    string_literal_sql,
)

PII_KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")
_CONTEXT_CHARS = 32
_MAX_FEATURE_VALUE = 99


def luhn_remainder_sql(digits: str) -> str:
    """Build SQL for the Luhn sum of a string's digits modulo 10, which is 0 for a valid card number."""
    doubled = "if(place % 2 = 0, digit, translate(digit, '0123456789', '0246813579'))"
    terms = f"transform(regexp_extract_all(reverse({digits}), '[0-9]', 0), (digit, place) -> int({doubled}))"
    return f"aggregate({terms}, 0, (total, term) -> total + term) % 10"


def _rlike_sql(pattern: str, text: str = "hit.value") -> str:
    return f"{text} RLIKE {string_literal_sql(pattern)}"


def _count(pattern: str) -> str:
    return f"size(regexp_extract_all(hit.value, {string_literal_sql(pattern)}, 0))"


def _preceded_by_sql(keywords: str) -> str:
    """Build a SQL predicate for whether a keyword appears shortly before the span, in the same sentence."""
    return _rlike_sql(
        rf"(?i)(?<![a-z])(?:{keywords})s?(?![a-z])\.?[^.!?\n]*\z", "around.before"
    )


_DIGIT_COUNT_SQL = _count("[0-9]")
_PASSES_LUHN_SQL = f"{luhn_remainder_sql('hit.value')} = 0"
_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex that generates candidate spans for one PII kind.

    A match that satisfies the validation rule ``proof`` is PII regardless of the model score. ``hint`` is a cheap
    prefilter that must hold for every text containing a match.
    """

    kind: str
    pattern: str
    hint: str = "has_digit"
    proof: str = "false"


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="contains(whole, '@')",
        proof="true",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        proof=_rlike_sql(rf"^(?>{_OCTET_PATTERN}(?:\.|$)){{4}}$"),
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        proof=f"{_DIGIT_COUNT_SQL} IN (16, 17, 18, 19) AND {_PASSES_LUHN_SQL}",
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        proof=_rlike_sql(r"^(?:[^0-9]*+[0-9]){8,15}$"),
    ),
    CandidateGenerator(
        "email",
        r"(?i)(?<![\w.%+-])[\w.%+-]++(?: ?[\[(]at[\])] ?| at | @ )[a-z0-9-]++"
        r"(?:(?: ?[\[(]dot[\])] ?| dot |\.)[a-z0-9-]++)++",
        hint=_rlike_sql(
            r"(?i)[ \[(](?:at|@)[ \])] ?[a-z0-9-]++(?:\.[a-z0-9-]| ?[\[(]?dot)", "whole"
        ),
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        hint="contains(whole, ':')",
    ),
    CandidateGenerator(
        "card", r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ .-][0-9]{4,6}){2,3})(?![0-9])"
    ),
    CandidateGenerator(
        "phone", r"(?<![\w+])\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?!\w)"
    ),
    CandidateGenerator(
        "national_id", r"(?<![\w-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])"
    ),
    CandidateGenerator(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "secret",
        r"(?<![\w+/-])(?=[\w+/-]+?[0-9A-Z])[\w+/-]{16,}+",
        hint=f"has_digit OR {_rlike_sql('[A-Z](?<=[A-Za-z_+/-].)', 'whole')}",
    ),
    CandidateGenerator(
        "secret",
        r"""(?<=[=:] ?["']?)[^\s"',;=:]{6,}+""",
        hint="contains(whole, '=') OR contains(whole, ':')",
    ),
)

# Expressions over a match (``hit``) and its context (``around``). Keywords cover English, German, French and Spanish.
FEATURES = {
    **{f"is_{kind}": f"hit.kind = '{kind}'" for kind in PII_KINDS},
    "length": "length(hit.value)",
    "digits": _DIGIT_COUNT_SQL,
    "capitals": _count("[A-Z]"),
    "small_letters": _count("[a-z]"),
    "digit_groups": _count("[0-9]+"),
    "class_changes": _count("[0-9]+|[A-Z]+|[a-z]+"),
    "first_group": "length(regexp_extract(hit.value, '[0-9]+', 0))",
    "last_group": "length(regexp_extract(reverse(hit.value), '[0-9]+', 0))",
    "spaces": _count(" "),
    "dots": _count(r"\."),
    "dashes": _count("-"),
    "slashes": _count("/"),
    "colons": _count(":"),
    "brackets": _count(r"[\[(]"),
    "leading_zero": _rlike_sql(r"^\(?0"),
    "passes_luhn": f"length(hit.value) < 40 AND {_DIGIT_COUNT_SQL} > 12 AND {_PASSES_LUHN_SQL}",
    "has_year": _rlike_sql(r"^(?:19|20)[0-9]{2}(?![0-9])|(?<![0-9])(?:19|20)[0-9]{2}$"),
    "is_hexadecimal": _rlike_sql("^[0-9a-f]++$"),
    "has_wide_group": _rlike_sql("::|[0-9A-Fa-f]{3}:"),
    "spells_dot": _rlike_sql(r"(?i)[ \[(]dot[ \])]"),
    "has_key_prefix": _rlike_sql("^(?:AKIA|ASIA|AIza|gh[opsu]_|[sp]k[_-]|xox[abp]-)"),
    "continues_number": f"{_rlike_sql('[0-9][.,:/-]?$', 'around.before')} OR {_rlike_sql('^[.,:/-][0-9]', 'around.after')}",
    "beside_number": f"{_rlike_sql('[0-9] $', 'around.before')} OR {_rlike_sql('^ [0-9]', 'around.after')}",
    "is_assigned": _rlike_sql("""[=:] ?["']?$""", "around.before"),
    "before_unit": _rlike_sql(
        r"(?i)^ ?(?:[%€$£]|(?:eur|usd|euro|dollar|km|kg|byte|people|unit)s?\b)",
        "around.after",
    ),
    "after_mail_word": _preceded_by_sql(
        "e?-?mail|write|contact|kontakt|courriel|correo"
    ),
    "after_phone_word": _preceded_by_sql(
        "(?:tele)?phone|tel|call|mobile|cell|fax|telefon|téléphone|tél|teléfono"
    ),
    "after_payment_word": _preceded_by_sql(
        "card|visa|amex|iban|account|karte|konto|carte|compte|tarjeta|cuenta"
    ),
    "after_identity_word": _preceded_by_sql("ssn|social security|tax id|passport"),
    "after_secret_word": _preceded_by_sql(
        "password|passwd|pwd|secret|token|(?:api)?key|bearer|passwort|passe|contraseña"
    ),
    "after_impersonal_word": _preceded_by_sql(
        "order|invoice|isbn|tracking|serial|part|version|build|commit|checksum|sha|md5|uuid|total|price|date|time"
        "|page|rechnung|commande|facture|pedido|factura"
    ),
}


def candidate_spans_sql(text: str) -> str:
    """Build SQL for all candidates, overlaps included: ``kind``, ``start``, ``end``, ``is_proven``, ``features``."""
    candidate_arrays = ", ".join(map(_generator_spans_sql, CANDIDATE_GENERATORS))
    before = paged_substring_sql(
        "paged", f"greatest(hit.start - {_CONTEXT_CHARS}, 0)", "hit.start"
    )
    after = paged_substring_sql("paged", "hit.end", f"hit.end + {_CONTEXT_CHARS}")
    feature_values = ", ".join(
        f"least(int({feature}), {_MAX_FEATURE_VALUE})" for feature in FEATURES.values()
    )
    features = let_sql(
        "around",
        f"named_struct('before', {before}, 'after', {after})",
        f"array({feature_values})",
    )
    featurized = f"""transform(hits, hit -> named_struct(
        'kind', hit.kind, 'start', hit.start, 'end', hit.end, 'is_proven', hit.is_proven, 'features', {features}
    ))"""
    featurized_or_empty = f"if(size(hits) = 0, array(), {let_sql('paged', split_pages_sql('whole'), featurized)})"
    matches = let_sql(
        "has_digit", _rlike_sql("[0-9]", "whole"), f"concat({candidate_arrays})"
    )
    return let_sql("whole", text, let_sql("hits", matches, featurized_or_empty))


def _generator_spans_sql(generator: CandidateGenerator) -> str:
    candidates = f"""transform({regex_matches_sql("whole", generator.pattern)}, hit -> named_struct(
        'kind', '{generator.kind}', 'start', hit.start, 'end', hit.end, 'value', hit.value,
        'is_proven', {generator.proof}
    ))"""
    return f"if({generator.hint}, {candidates}, array())"
