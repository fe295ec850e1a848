"""Judge captured URLs by the filter lists that were in force when each was fetched.

Filter lists change: each dated entry adds a domain to a list or takes it off. Entries become
intervals of validity, and every capture is joined as of its fetch time with those of its host
and of the domains above it. Intervals and captures meet by domain and period of ``PERIOD``
days, so a capture sees only the entries near its time, and the captures of a domain that many
share, such as a top-level one, are spread over the periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_HOST = 253  # longest host name that DNS allows
PERIOD = 30


def url_host(url: Column | str) -> Column:
    """Lower-case host of a URL without user, port and trailing dot; null if there is none."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    host = F.lower(F.rtrim(host, F.lit(".")))
    return F.when((host != "") & (F.length(host) <= MAX_HOST), host)


def domains(host: Column) -> Column:
    """A host and all domains above it: ``a.b.org``, ``b.org``, ``org``."""
    labels = F.split(host, r"\.")
    return F.transform(labels, lambda _, k: F.array_join(F.slice(labels, k + 1, F.size(labels)), "."))


def validity(entries: DataFrame) -> DataFrame:
    """Intervals ``list, domain, since, until`` in which a domain is on a list.

    ``entries`` has ``list, domain, dated, listed``. An interval begins with its date and ends
    before the next entry's date; ``until`` is null while it lasts. Of entries with the same
    date, one that takes the domain off wins. Entries with a null are ignored.
    """
    named = entries.select("list", F.lower("domain").alias("domain"), "dated", "listed").dropna()
    daily = named.groupBy("list", "domain", "dated").agg(F.min("listed").alias("listed"))
    later = F.lead("dated").over(Window.partitionBy("list", "domain").orderBy("dated"))
    return daily.withColumn("until", later).where("listed").select("list", "domain", F.col("dated").alias("since"), "until")


def _period(time: Column | str) -> Column:
    return F.floor(F.unix_date(F.to_date(time)) / PERIOD)


def judge(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``lists``, the sorted names of the lists that held a capture's domain when it was fetched.

    ``captures`` has ``url, fetched_at``. All its rows and other columns stay, but for one named
    ``lists``. Captures without a host or a fetch time are on no list; a host of more than
    ``MAX_HOST`` characters counts as none.
    """
    fetches = captures.select("url", "fetched_at").distinct()
    named = fetches.select("url", "fetched_at", _period("fetched_at").alias("period"), F.explode(domains(url_host("url"))).alias("domain"))
    first, last = map(F.lit, captures.agg(F.min(_period("fetched_at")), F.max(_period("fetched_at"))).first())
    ends = F.when(F.col("until").isNull(), last).otherwise(F.least(_period("until"), last))
    spans = validity(entries).withColumns({"starts": F.greatest(_period("since"), first), "ends": ends}).where("starts <= ends")
    spans = spans.select("list", "domain", "since", "until", F.explode(F.sequence("starts", "ends")).alias("period"))
    in_force = (F.col("fetched_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    found = named.join(spans, ["domain", "period"]).where(in_force)
    found = found.groupBy("url", "fetched_at").agg(F.array_sort(F.collect_set("list")).alias("_lists"))
    judged = captures.drop("lists").join(found, ["url", "fetched_at"], "left")
    return judged.withColumn("lists", F.coalesce("_lists", F.array().cast("array<string>"))).drop("_lists")
