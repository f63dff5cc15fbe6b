"""Channel, holiday, station and daypart classifications."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sales channels served at a table; every other channel is off-premise.
ON_PREMISE_CHANNELS = ("Dining Room", "Bar", "Bar Dining", "Patio")
# Channels counted as off-premise in the sales trend reports.
OFF_PREMISE_SALES_CHANNELS = ("Delivery", "Digital", "To Go Sales")
# Holidays with unusually heavy demand.
BUSY_HOLIDAYS = ("Mothers Day", "Christmas", "Valentines Day", "Fathers Day")
# Holiday names whose yearly variants are merged into one group.
MERGED_HOLIDAYS = ("New Year", "Thanksgiving", "Christmas")
# The expo (pass) station, which does not cook.
EXPO_STATION = "KMEXPO"
# Spelling folds applied to lower-cased station names to get location keywords.
STATION_KEYWORD_FOLDS = (("broiler", "broil"), ("sandwich", "sand"), ("apps", "app"))
COMBO_SEPARATOR = " / "


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def service(channel: str | Column) -> Column:
    """'on' for table channels (exact names), 'off' for all others, including null."""
    ch = _c(channel)
    return F.when(ch.isin(*ON_PREMISE_CHANNELS), F.lit("on")).otherwise(F.lit("off"))


def merged_sales_channel(channel: str | Column) -> Column:
    """Table channels become On-Premise; Banquet and Café become Banquet."""
    ch = _c(channel)
    return (
        F.when(ch.isin(*ON_PREMISE_CHANNELS), F.lit("On-Premise"))
        .when(ch.isin("Banquet", "Café"), F.lit("Banquet"))
        .otherwise(ch)
    )


def sales_channel_type(channel: str | Column) -> Column:
    return F.when(_c(channel).isin(*OFF_PREMISE_SALES_CHANNELS), "off").otherwise("on")


def holiday_group(desc: str | Column) -> Column:
    """Holiday description without its ' - yyyy' suffix, yearly variants merged."""
    d = _c(desc)
    base = F.left(d, F.greatest(F.length(d) - 7, F.lit(0)))
    out = base
    for name in reversed(MERGED_HOLIDAYS):
        out = F.when(base.contains(name), F.lit(name)).otherwise(out)
    return out


def busy_holiday(group: str | Column) -> Column:
    return F.when(_c(group).isin(*BUSY_HOLIDAYS), 1).otherwise(0)


def station_keyword_py(name: str) -> str:
    kw = name.lower()
    for a, b in STATION_KEYWORD_FOLDS:
        kw = kw.replace(a, b)
    return kw


def daypart(wd: Column, hour: Column) -> Column:
    """wl weekday lunch Mon-Fri 12-13; wd weekday dinner Mon-Thu 18-19;
    ed weekend dinner Fri-Sun 18-20; el weekend lunch Sat-Sun 11-13.
    Later rules win where they overlap; other hours give null."""
    out = F.lit(None).cast("string")
    out = F.when((wd <= 4) & hour.between(12, 13), "wl").otherwise(out)
    out = F.when((wd <= 3) & hour.between(18, 19), "wd").otherwise(out)
    out = F.when((wd >= 4) & hour.between(18, 20), "ed").otherwise(out)
    out = F.when((wd >= 5) & hour.between(11, 13), "el").otherwise(out)
    return out
