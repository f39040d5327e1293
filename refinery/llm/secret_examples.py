"""Data augmentation for the secret classifier: random keys and hard negatives embedded in real text contexts.

Rule-based labels only cover the formats that the rules match. These examples train the network to recognize random
keys in any alphabet. All values are generated from a seed; none is a real credential.
"""

import random
import re
import string
import uuid
from collections.abc import Sequence

from refinery.llm.char_cnn import Finding
from refinery.llm.secret_rules import CONTEXT_CHARACTERS

_BASE62 = string.ascii_letters + string.digits
_KEY_ALPHABETS = (
    _BASE62,
    _BASE62 + "+/",
    _BASE62 + "-_",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    "0123456789ABCDEF",
    "0123456789abcdef",
)
_KEY_PREFIXES = (
    "",
    "",
    "",
    "",
    "sk-",
    "sk_live_",
    "ghp_",
    "xoxb-",
    "AIza",
    "eyJ",
    "key-",
)
# Text before and after a value. Used for both secrets and non-secrets, but passwords require a keyword context.
_DELIMITER_PAIRS = (
    (" ", " "),
    (" ", " "),
    ("\n", "\n"),
    (' = "', '"'),
    (": ", "\n"),
    ("=", "&"),
    (" '", "',"),
    (" (", ")."),
)
_EMAIL_CONTEXT = (" ", "@mail.example.org ")
_SECRET_CONTEXTS = (
    (" Bearer ", "\n"),
    (' pwd = "', '"'),
    (" passphrase: ", "\n"),
    (" password is ", ". "),
    (" auth=", "&"),
)
_WORDS = (
    "account action build cache client config content data default element error event file first format handler "
    "image index input item layout list main manager message model name number order output page public query "
    "report request result server service source static string system table test update user value version view"
).split()


def generate_synthetic_findings(
    count: int, context_findings: Sequence[Finding], seed: int
) -> list[tuple[Finding, bool]]:
    """Generate ``count`` labelled findings, alternating secret and non-secret, with context from ``context_findings``."""
    rng = random.Random(seed)
    # Also build identifiers from corpus words; otherwise any unseen word would look random to the model.
    corpus_words = [
        word
        for before, _, after in context_findings
        for word in re.findall("[a-z]{3,}", f"{before} {after}")
    ]
    examples = []
    for i in range(count):
        is_secret = i % 2 == 0
        has_keyword = is_secret and rng.random() < 0.3
        prefix, suffix = rng.choice(
            _SECRET_CONTEXTS if has_keyword else (*_DELIMITER_PAIRS, _EMAIL_CONTEXT)
        )
        if context_findings and rng.random() < 0.6:
            before, _, after = rng.choice(context_findings)
        else:
            before, after = (
                " ".join(rng.choices(_WORDS, k=rng.randint(0, 6))) for _ in range(2)
            )
        vocabulary = rng.choice([_WORDS, corpus_words or _WORDS])
        value = (
            _generate_key(rng, shortest=10 if has_keyword else 20)
            if is_secret
            else _generate_non_secret(rng, vocabulary)
        )
        before, after = before.rstrip() + prefix, suffix + after.lstrip()
        examples.append(
            (
                (before[-CONTEXT_CHARACTERS:], value, after[:CONTEXT_CHARACTERS]),
                is_secret,
            )
        )
    return examples


def _generate_key(rng: random.Random, shortest: int) -> str:
    return rng.choice(_KEY_PREFIXES) + "".join(
        rng.choices(rng.choice(_KEY_ALPHABETS), k=rng.randint(shortest, 56))
    )


def _generate_non_secret(rng: random.Random, vocabulary: Sequence[str]) -> str:
    words = rng.choices(vocabulary, k=rng.randint(2, 6))
    numbers = [str(rng.randrange(256)) for _ in range(4)]
    candidates = (
        "_".join(words),
        "_".join(words).upper(),
        words[0] + "".join(words[1:]).title(),
        "".join(word.title() for word in words) + rng.choice(("", numbers[0])),
        f"/{'/'.join(words)}.html",
        f"//www.{words[0]}.org/{'-'.join(words[1:])}/{numbers[0]}",
        f"{words[0]}{numbers[0]}.{words[1]}.com",
        words[0] + rng.choice(("", ".", "_", "-")) + numbers[0],
        f"{words[0]}-v{'.'.join(numbers[:3])}",
        ".".join(numbers),
        f"{rng.randint(1990, 2030)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}T{rng.randrange(24):02}",
        "".join(rng.choices(string.digits, k=rng.randint(8, 20))),
        str(uuid.UUID(int=rng.getrandbits(128), version=4)),
    )
    return rng.choice(candidates)
