"""Authors and translators named in the publication lines of listed books."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import text

#: Ends the name of a translator.
TRANSLATED = "译"
#: An author's country, in brackets before the name.
COUNTRY_PATTERN = r"\A(?:\[([^\]]*)\]|\(([^)]*)\)|（([^）]*)）)"
# Stands for a slash inside a date while a line is split; no page text holds it.
_DATE_SLASH = "\x01"


def people_parts(pub: Column) -> Column:
    """The parts of a publication line that name people: the first, and all
    before publisher, date and price.

    A date written with slashes (2012/8 or 2012/8/3) counts as one part.
    """
    line = F.array_join(F.transform(F.split(pub, "/"), text.ustrip), "/")
    line = F.regexp_replace(line, r"(?<=(?:\A|/)[0-9]{4})/(?=[0-9]{1,2}/)", _DATE_SLASH)
    line = F.regexp_replace(line, rf"(?<=(?:\A|/)[0-9]{{4}}{_DATE_SLASH}[0-9]{{1,2}})/(?=[0-9]{{1,2}}/)", _DATE_SLASH)
    parts = F.split(line, "/")
    people = F.filter(parts, lambda _, i: (i == 0) | (i < F.size(parts) - 3))
    return F.transform(people, lambda part: F.translate(part, _DATE_SLASH, "/"))


def list_contributors(parsed: DataFrame) -> DataFrame:
    """(book_key, name, role, country) for everyone named with a listed book.

    ``parsed`` has the items of stored pages.  Items without address and title
    are left out, and so are empty and unknown names.  Of several countries given
    for one person the first in text order is kept.
    """
    items = parsed.select(F.explode("items").alias("item")).select(
        F.coalesce(text.na_to_null("item.url"), text.na_to_null("item.title")).alias("book_key"), "item.pub_text")
    parts = items.filter("book_key is not null").select("book_key", F.explode(people_parts(F.col("pub_text"))).alias("part"))
    name = F.regexp_replace(F.regexp_replace("part", COUNTRY_PATTERN, ""), rf"{TRANSLATED}\z", "")
    country = F.concat(*(F.regexp_extract("part", COUNTRY_PATTERN, i) for i in (1, 2, 3)))
    people = parts.select(
        "book_key", text.author_name(name).alias("name"),
        F.when(F.endswith("part", F.lit(TRANSLATED)), "translator").otherwise("author").alias("role"),
        F.nullif(country, F.lit("")).alias("country"))
    return people.filter("name is not null").groupBy("book_key", "name", "role").agg(F.min("country").alias("country"))
