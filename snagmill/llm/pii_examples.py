"""A small labelled dataset for bootstrapping the PII tagger. All values are synthetic.

Extend it with labelled sentences from your own corpus; the tagger only recognizes formats it was trained on.
"""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from snagmill.runtime import create_local_table

# Template syntax: (a|b) is a choice, # a digit, ^ an uppercase letter, % a hex digit, ? a base32 character, ~ a
# lowercase word, and {n} repeats the preceding character. The PII value is enclosed in « and ».
PII_TEMPLATES = {
    "email": (
        "«~@~.~»",
        "«~.~@~.~.~»",
        "«~.##@~#.~.~»",
        "«^~_~@~-~.~»",
        "«~ [at] ~ [dot] ~»",
        "«~.~ (at) ~ (dot) ~»",
        "«~[at]~.~»",
    ),
    "ip": (
        "«1##.##.1##.#»",
        "«##.1##.##.1##»",
        "«%{4}:%{4}:%{3}:%{4}:%{4}:%{2}:%{4}:%{4}»",
        "«%{4}:%{3}::%{4}:%{3}»",
    ),
    "card": (
        "«#{16}»",
        "«#{4} #{4} #{4} #{4}»",
        "«#{4}-#{4}-#{4}-#{4}»",
        "«#{4}.#{4}.#{4}.#{4}»",
    ),
    "phone": (
        "«+# (###) ###-#{4}»",
        "«+## ## #{4} #{4}»",
        "«(###) ###-#{4}»",
        "«###-###-#{4}»",
        "«###.###.#{4}»",
        "(Phone:|phone|Tel.|tel:|Mobile:|fax|call) «(#{10}|#{4} #{6}|### #{4} #{4}|###-#{4}|## ## ## ## ##)»",
    ),
    "secret": (
        "(password|passwd|pwd|token|secret|api_key|PASSWORD)=«(%{18}|%{32}|^~##|?{20})»",
        '(password|token|secret|api_key|TOKEN) = "«(%{40}|%{24}|?{32}|~#{4})»"',
        "(Password:|password:|Token:|apikey:|Bearer) «(%{32}|?{24}|^~###)»",
        "«^{4}?{6}#?{9}»",
    ),
    "id_number": (
        "«###-##-#{4}»",
        "(SSN|ssn:|Passport|passport) «(#{9}|^#{8})»",
        "(IBAN |iban: |)«^^#{20}»",
    ),
    "name": ("(Mr|Mr.|Mrs.|Ms.|Dr.|Prof.|Herr|Frau|Mme|Sra.) «(^~|^~ ^~|^~ ^~)»",),
}
NON_PII_TEMPLATES = (
    "#",
    "##",
    "###",
    "#{4}",
    "#{5}",
    "#{7}",
    "#.#",
    "#.##",
    "##,###",
    "#,###,###",
    "$##.##",
    "##:##",
    "##:##:##",
    "(#{4})",
    "[##]",
    "#{4}-##-##",
    "##/##/#{4}",
    "##.##.#{4}",
    "#{4}-#{4}",
    "##-##",
    "### ### ###",
    "#{4} #{4}",
    "# + # = #",
    "(version|Version) (#|#.#|#.##.#)",
    "v#.#.#",
    "^^ ^^-^^ #.#",
    "^^^",
    "^{6}",
    "^{12}",
    "^#",
    "^^-###",
    "~#",
    "^~ ^~ ^~",
    "(order|Invoice|total|page) (#{6}|#{10}|###-###)",
    "ISBN ###-#-##-#{6}-#",
    "(commit|checksum) (%{7}|%{40}|%{32})",
    "~ = ##",
    '~ = "~"',
    "~=~",
    "~=#",
    "~: ~",
    "~_~",
    "~-~",
    "~'~",
    "~/~",
    "~.~",
    "@~",
    "https://~.~/~",
    "https://~.~/~/#{5}",
    "~(***|$$$|&&&|---|+++)",
    "^~(.|,)(***|$$$|&&&)",
    "~ at ~",
    "At ~",
    "at ~ at ~",
    "~ dot ~",
    "at ##:##",
    "(password|token|secret|phone|call|passport|fax|tel|mobile) ~",
    "## (ms|ms.|dr.) (~|^~)",
    "(dr|ms|mme)(.|) ^~",
)

_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "%": "0123456789abcdef",
    "?": string.ascii_uppercase + "234567",
}


def generate_synthetic_examples(
    spark: SparkSession, count: int = 2_000, seed: int = 0
) -> DataFrame:
    """Generate rows of ``text`` and ``spans``. Two thirds of the sentences contain PII, and all contain a hard negative."""
    rng = random.Random(seed)
    rows = [_generate_sentence(rng, personal=i % 3 > 0) for i in range(count)]
    return create_local_table(
        spark,
        rows,
        "text string, spans array<struct<kind: string, start: bigint, end: bigint>>",
    )


def _generate_sentence(rng: random.Random, personal: bool) -> tuple[str, list[dict]]:
    kind, template = rng.choice(
        [
            (kind, template)
            for kind, templates in PII_TEMPLATES.items()
            for template in templates
        ]
    )
    filler_templates = rng.choices(
        ("~", "~,", "~. ^~", "^~", "~(!|?|!!)"), (10, 2, 2, 1, 1), k=rng.randint(0, 6)
    )
    apply_case = rng.choices((str, str.upper, str.title), (8, 1, 1))[0]
    parts = [
        _fill_template(rng.choice(NON_PII_TEMPLATES), rng),
        *(apply_case(_fill_template(filler, rng)) for filler in filler_templates),
    ]
    parts += [
        _fill_template(template, rng) + rng.choice(("", "", "", "", ",", ".", "!"))
    ] * personal
    rng.shuffle(parts)
    annotated_text = " ".join(parts) + rng.choice((".", ".", ""))
    spans = [
        {
            "kind": kind,
            "start": annotated_text.find("«"),
            "end": annotated_text.find("»") - 1,
        }
    ] * personal
    return re.sub("[«»]", "", annotated_text), spans


def _fill_template(template: str, rng: random.Random) -> str:
    template = re.sub(
        r"\(([^()]*\|[^()]*)\)", lambda match: rng.choice(match[1].split("|")), template
    )
    template = re.sub(r"(.)\{(\d+)\}", lambda match: match[1] * int(match[2]), template)
    template = re.sub(
        "~",
        lambda _: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(1, 9))),
        template,
    )
    return "".join(
        rng.choice(_PLACEHOLDER_ALPHABETS.get(char, char)) for char in template
    )
