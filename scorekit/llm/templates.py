"""Column expressions that normalize text into a template of words and typed placeholders."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, lower, regexp_extract_all, transform, when

NUMBER, NAME, UNIT = "<num>", "<name>", "<unit>"

# Numbers that are usually spelled out.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, money and other quantities. Matched only after a number,
# with an optional plural "s".
UNITS = """
    mm cm m km ft yd mi millimeter centimeter meter kilometer millimetre centimetre metre kilometre
    inch inches foot feet yard mile acre hectare
    mg g kg lb oz milligram gram kilogram ton tonne pound ounce
    ml l milliliter liter millilitre litre gallon quart pint cup
    ms sec min h hr second minute hour day week month year
    dollar cent euro yen rupee usd eur gbp
    percent degree mph kph watt volt joule newton calorie kwh hz kb mb gb tb
""".split()

# Words that are capitalized because they start a sentence and should not be treated as names.
SENTENCE_STARTERS = """
    A An The This That These Those There It I We You They If When While After Before Then So But And
    In On At For From To Of With By As Each Every All How What Which Who Why Where Is Are Was Were
    Do Does Did Find Calculate Compute Solve Let Suppose Given
""".split()

# A token is a run of letters, a decimal number, or one character of a script without spaces (CJK).
_CJK_RANGES = r"぀-ヿ㐀-鿿"
_TOKEN = (
    rf"[a-zA-Z]++(?![^\x00-\x7f])|[\p{{L}}\p{{M}}&&[^{_CJK_RANGES}]]+"
    rf"|\p{{Nd}}(?:[\p{{Nd}}.,]*\p{{Nd}})?|[{_CJK_RANGES}]"
)


def tokens(text: Column | str) -> Column:
    """Tokenize text into words and numbers, preserving case and ignoring punctuation and spacing."""
    return regexp_extract_all(text, lit(_TOKEN), 0)


def template(raw_tokens: Column) -> Column:
    """Replace each token from :func:`tokens` with its placeholder, or lowercase it if it has none.

    A name starts with an uppercase letter followed by a lowercase one, regardless of its position
    in the sentence, so a passage has the same template in every context.
    """
    plurals = [f"{unit}s" for unit in UNITS]

    def normalize_token(token: Column, index: Column) -> Column:
        word = lower(token)
        return (
            when(_is_number(token), NUMBER)
            .when(
                word.isin(*UNITS, *plurals) & _is_number(get(raw_tokens, index - 1)),
                UNIT,
            )
            .when(word == token, token)
            .when(token.rlike(r"^\p{Lu}\p{Ll}") & ~token.isin(SENTENCE_STARTERS), NAME)
            .otherwise(word)
        )

    return transform(raw_tokens, normalize_token)


def is_placeholder(symbol: Column) -> Column:
    return symbol.startswith("<")


def _is_number(token: Column) -> Column:
    # The ASCII check short-circuits the regex for most words.
    is_digits = ~F.ascii(token).between(ord("A"), ord("z")) & token.rlike(r"^\p{Nd}")
    return is_digits | lower(token).isin(NUMBER_WORDS)
