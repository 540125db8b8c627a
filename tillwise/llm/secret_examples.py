"""Generate synthetic labelled findings for a corpus that has no reviewed findings yet.

Random strings in common credential formats, and harmless strings that resemble them, are inserted
into text from the corpus. Rule matches in that text are added as extra positive examples.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.llm.batches import map_slices
from tillwise.llm.char_cnn import VALUE_CHARS, Candidate
from tillwise.llm.documents import bounded_sample, document_key, sanitize_text
from tillwise.llm.secret_patterns import extract_candidate, find_rule_spans
from tillwise.sources.tables import create_local_dataframe

FINDINGS_DDL = "before string, value string, after string, is_secret boolean"

# In a template, {name:n} or {name:n-m} expands to that many random characters from the named
# alphabet. {word} and {Word} expand to corpus words, and {a|b} to one of the alternatives.
ALPHABETS = {
    "digit": string.digits,
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "letter": string.ascii_lowercase,
    "LETTER": string.ascii_uppercase,
    "lower": string.ascii_lowercase + string.digits,
    "upper": string.ascii_uppercase + string.digits,
    "alnum": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "urlsafe": string.ascii_letters + string.digits + "-_",
    "any": string.ascii_letters + string.digits + "!#$%&*+-?@^_~",
}
# Values that are secrets in any context.
KEY_TEMPLATES = (
    "{alnum:20-64}",
    "{lower:28-48}",
    "{upper:20-40}",
    "{HEX:32-64}",
    "{hex:32-64}",
    "{base64:30-86}{|=|==}",
    "{urlsafe:24-64}",
    "{AKIA|ASIA}{upper:16}",
    "{ghp|gho|ghs|npm|hf}_{alnum:34-36}",
    "{sk|rk}_{live|test}_{alnum:24-40}",
    "{sk-|glpat-|AIza|SG.}{urlsafe:20-48}",
    "{xoxb|xoxp}-{digit:11-13}-{digit:11-13}-{alnum:24}",
    "eyJ{urlsafe:17-33}.eyJ{urlsafe:24-60}.{urlsafe:43}",
)
# Letter-only keys differ from long words only in spelling, so they need more training examples.
LETTER_KEY_TEMPLATES = (
    "{letter:20-32}",
    "{LETTER:20-28}",
    "{AKIA|ASIA}{LETTER:16}",
    "ASIA{LETTER:16}",
)
# Values that are secrets only where a credential is expected.
PASSWORD_TEMPLATES = (
    "{any:8-20}",
    "{alnum:8-20}",
    "{hex:16-22}",
    "{Word}{digit:2-4}{!|#|$|@}{alnum:0-4}",
)
# Non-secret values that appear where a credential is expected.
PLACEHOLDER_TEMPLATES = (
    "{your|my|example|dummy}{_|-}{password|token|key}{|_here}",
    "{<|$|%}{API_KEY|DB_PASSWORD|ACCESS_TOKEN|SECRET}{>||%}",
    "{xxxxxxxx|********|XXXXXXXXXXXXXXXX|[REDACTED]|required|undefined}",
    "{os.environ[|os.getenv(|process.env.|config.|self.}{word}",
    "{word}{word}{|.}",
    "{Word}{word}",
)
# Values that look technical but are not secrets.
HARD_NEGATIVE_TEMPLATES = (
    "{digit:12-19}",
    "{digit:1-3}.{digit:1-3}.{digit:1-3}.{digit:1-3}",
    "{+1-|+44-|}{digit:3-4}-{digit:3-4}-{digit:4}",
    "{digit:4}-{digit:4}-{digit:4}-{digit:4}",
    "20{digit:2}-{digit:2}-{digit:2}T{digit:2}{|-00-00Z}",
    "{hex:8}-{hex:4}-{hex:4}-{hex:4}-{hex:12}",
    "{word}-{digit:1}.{digit:1-2}.{digit:1-2}{|-rc1|.tar.gz|-x86_64.whl}",
    "{word}{word}{.|_|-|}{digit:1-4}",
    "{Word}{word}{.|_|-|}{digit:1-4}",
    "{mail|www|cdn|host}{digit:1-2}.{example|test}.{com|org|net}",
    "{|//}{word}{digit:0-2}.{word}.{com|org|net}/{word}/{digit:1-5}",
    "{IMG|DSC|report}_{digit:4-8}_{digit:2-6}.{jpg|pdf|csv}",
    "/{usr|var|home}/{word}/{word}{digit:1}/{word}.{py|log|txt}",
    "{get|set|is|on}{Word}{Word}{|Id|ById|V2}",
    "{Word}{Word}{Word}",
    "{word}.{Word}{word}",
    "{ISBN|INV|ORD|CVE}-{digit:3-4}-{digit:4-10}",
)
# Fragments for generating long words, in case the corpus contains few.
_PREFIX = "{anti|counter|de|electro|hyper|inter|micro|non|over|photo|pseudo|psycho|trans|un|ver}"
_STEM = (
    "{character|chemic|constitution|environment|graph|industri|magnet|nation|physiolog|represent"
    "|arbeits|geschwindig|gesellschafts|haupt|pflicht|schutz|sicherungs|wirtschafts|zusammen}"
)
_SUFFIX = (
    "{ability|alization|ally|amente|ellement|ically|istic|iveness|keiten|ology|ungen}"
)
_NOUN = "{Buffer|Config|Count|Customer|Factory|Index|Name|Object|Order|Query|Request|Type|Value}"
# Non-secret values without digits, which must not be misclassified as letter-only keys.
LONG_WORD_TEMPLATES = (
    _PREFIX + _STEM + _SUFFIX,
    _PREFIX + _STEM + _STEM + _SUFFIX,
    "{word}" + _STEM + _STEM,
    "{word}{word}{word}{word}",
    "{get|set|find|update}" + _NOUN + _NOUN + "{|By|For}" + _NOUN,
    "{get|set|find|update}" + _NOUN + _NOUN + "{|Id|ById|List}",
    "{word}{-|_|.|/}{word}{-|_|.|/}{word}{-|_|.|/}{word}",
    _PREFIX + "{-|_}" + _STEM + "{-|_}{of|the|by|with}{-|_}{word}",
    "{|//}{www|docs|mail}.{example|test|wiki}.{com|org|net}/{word}{|/index.html|/about}",
    "{--------------------|____________________|xxxxxxxxxxxxxxxxxxxx|hahahahahahahahahaha}",
)
# Context templates, where … marks the value. Keyword contexts signal a credential; neutral ones do not.
KEYWORD_CONTEXTS = (
    "{password|PASSWORD|pwd|db_pass|passphrase|credential}{=| = |: }…",
    '{api_key|apiKey|secret_key|client_secret|auth|AUTH_TOKEN|token|private_key}{=| = |: }"…"',
    '"{password|accessToken|secretKey|credentials}": "…",',
    "'{pass|secret|key}' => '…'",
    "{Authorization: Bearer|the password is} …",
    "{postgres|https|redis}://{word}:…@{word}",
)
NEUTRAL_CONTEXTS = (
    "…",
    "…",
    "…",
    "….",
    "(…)",
    '"…"',
    "{word}{=|: }…",
    "{word}@…",
    "…@{word}",
)

_SLOT_PATTERN = re.compile(r"\{([^{}]*)\}")


def bootstrap_findings(
    docs: DataFrame, n_examples: int = 8_000, max_documents: int = 2_000, seed: int = 0
) -> DataFrame:
    """Generate ``n_examples`` labelled findings with context from up to ``max_documents`` texts."""
    texts = bounded_sample(
        docs.select(document_key(), sanitize_text()), max_documents, "key"
    )
    excerpts = sorted(
        map(tuple, map_slices(texts, _extract_excerpts, FINDINGS_DDL).collect())
    )
    contexts = [
        (before, after) for before, _, after, is_secret in excerpts if not is_secret
    ] or [("", "")]
    words = [
        word.lower()
        for before, _ in contexts
        for word in re.findall("[A-Za-z]{3,}", before)
    ]
    rng, words = random.Random(seed), words or ["account", "service", "table"]
    examples = [
        _generate_example(rng, *rng.choice(contexts), words) for _ in range(n_examples)
    ]
    return create_local_dataframe(
        docs.sparkSession, examples + [row for row in excerpts if row[-1]], FINDINGS_DDL
    )


def _extract_excerpts(rows: pa.RecordBatch) -> list:
    """Extract one word-boundary context per text, plus its first rule match cut to one frame."""
    excerpts = []
    for version, text in zip(
        rows["key"].field("version"), rows["text"].to_pylist(), strict=True
    ):
        boundary = text.find(" ", version.as_py() % (len(text) + 1)) + 1
        excerpts.append((*extract_candidate(text, boundary, boundary), False))
        if finding := next(find_rule_spans(text), None):
            before, value, after = extract_candidate(text, *finding[1:])
            excerpts.append((before, value[:VALUE_CHARS], after, True))
    return list(map(list, zip(*excerpts, strict=True)))


def _generate_example(
    rng: random.Random, before: str, after: str, words: Sequence[str]
) -> tuple:
    is_secret = rng.random() < 0.45
    has_keyword = rng.random() < 0.4
    if is_secret:
        templates = rng.choice(
            [KEY_TEMPLATES, PASSWORD_TEMPLATES]
            if has_keyword
            else [KEY_TEMPLATES, KEY_TEMPLATES, LETTER_KEY_TEMPLATES]
        )
    else:
        templates = (
            PLACEHOLDER_TEMPLATES
            if has_keyword
            else rng.choice(
                [HARD_NEGATIVE_TEMPLATES, HARD_NEGATIVE_TEMPLATES, LONG_WORD_TEMPLATES]
            )
        )
    prefix, _, suffix = _render_template(
        rng.choice(KEYWORD_CONTEXTS if has_keyword else NEUTRAL_CONTEXTS), rng, words
    ).partition("…")
    value = _render_template(rng.choice(templates), rng, words)
    if templates is LONG_WORD_TEMPLATES:
        value = rng.choice([value, value, value.capitalize(), value.upper()])
    # Occasionally drop the context to simulate a value at the start or end of a text.
    before, after = (
        context if rng.random() < 0.95 else "" for context in (before, f" {after}")
    )
    return *Candidate(before + prefix, value, suffix + after), is_secret


def _render_template(template: str, rng: random.Random, words: Sequence[str]) -> str:
    def fill_slot(slot: re.Match) -> str:
        name, _, length_range = slot[1].partition(":")
        if name in ALPHABETS:
            min_length, _, max_length = length_range.partition("-")
            length = rng.randint(int(min_length), int(max_length or min_length))
            return "".join(rng.choices(ALPHABETS[name], k=length))
        if name.lower() == "word":
            return (
                rng.choice(words) if name.islower() else rng.choice(words).capitalize()
            )
        return rng.choice(slot[1].split("|"))

    return _SLOT_PATTERN.sub(fill_slot, template)
