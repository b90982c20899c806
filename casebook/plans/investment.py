"""Start-up investment analysis: funding rounds, companies and main sectors.

Company keys match only after lower-casing (``/Organization/X`` and
``/organization/x`` are one company). Rounds and companies both grow with
the data, so their join is a shuffle join left to adaptive execution, which
also splits the partitions of companies with very many rounds. The sector
map has one row per category (a fixed table) and the chosen-country lists
are at most a handful of rows: those are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.functions import first_token, parse_date, repair_na_zero
from casebook.operators.aggregate import top_n, top_n_per_group
from casebook.operators.profile import candidate_keys
from casebook.session import new_run_dir, written
from casebook.sources import SECTOR_COLUMNS, load_table, write_csv
from casebook.sources.tables import FUNDING_ROUNDS

VENTURE = "venture"
LOW, HIGH = 5_000_000.0, 15_000_000.0

# ISO-3 codes of countries counted as English-speaking.
ENGLISH_SPEAKING = [
    "USA", "GBR", "IND", "CAN", "AUS", "IRL", "NZL", "SGP", "ZAF", "NGA",
    "KEN", "PHL", "PAK", "GHA", "UGA", "ZMB", "ZWE", "JAM", "MLT", "BWA",
]

# Funding types compared by mean round size.
CANDIDATE_TYPES = ["venture", "angel", "seed", "private_equity"]


def rounds(spark: SparkSession, base: str) -> DataFrame:
    """Funding rounds with the company key lower-cased."""
    return load_table(spark, base, "funding_rounds").withColumn("company_permalink", F.lower("company_permalink"))


def companies(spark: SparkSession, base: str) -> DataFrame:
    """Companies with the key lower-cased (it stays unique)."""
    return load_table(spark, base, "companies").withColumn("permalink", F.lower("permalink"))


# ---------------------------------------------------------------- master table

MASTER_COLUMNS = [f.name for f in FUNDING_ROUNDS.fields] + [
    "name", "homepage_url", "category_list", "status", "country_code", "state_code", "region", "city", "founded_at",
]


def master_frame(r: DataFrame, c: DataFrame) -> DataFrame:
    """Every round with its company's columns (null when the company is unknown)."""
    return r.join(c.withColumnRenamed("permalink", "company_permalink"), "company_permalink", "left").select(*MASTER_COLUMNS)


def funding_master_build(spark: SparkSession, base: str) -> DataFrame:
    """The master table, also written as CSV (header, quoted, nulls as NA).

    The result comes from a typed copy: CSV cannot tell a company named ``NA`` from a
    missing one.
    """
    master = written(master_frame(rounds(spark, base), companies(spark, base)))
    write_csv(master, new_run_dir(spark, "funding_master"))
    return master


FUNDING_MASTER_BUILD_SQL = """
SELECT lower(r.company_permalink) AS company_permalink, r.funding_round_permalink, r.funding_round_type,
       r.funding_round_code, r.funded_at, r.raised_amount_usd, c.name, c.homepage_url, c.category_list,
       c.status, c.country_code, c.state_code, c.region, c.city, c.founded_at
FROM funding_rounds r LEFT JOIN companies c ON lower(r.company_permalink) = lower(c.permalink)
"""


# ---------------------------------------------------------------- keys

def funding_key_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Company keys on one side only, in both directions."""
    rk = rounds(spark, base).select(F.col("company_permalink").alias("permalink")).distinct()
    ck = companies(spark, base).select("permalink")
    orphan_rounds = rk.join(ck, "permalink", "left_anti").withColumn("direction", F.lit("round_without_company"))
    idle_companies = ck.join(rk, "permalink", "left_anti").withColumn("direction", F.lit("company_without_round"))
    return orphan_rounds.unionByName(idle_companies)


FUNDING_KEY_GAPS_SQL = """
SELECT DISTINCT lower(company_permalink) AS permalink, 'round_without_company' AS direction FROM funding_rounds
WHERE lower(company_permalink) NOT IN (SELECT lower(permalink) FROM companies)
UNION ALL
SELECT lower(permalink), 'company_without_round' FROM companies
WHERE lower(permalink) NOT IN (SELECT lower(company_permalink) FROM funding_rounds)
"""


def company_candidate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Columns of the companies table with no null and no repeated value."""
    return candidate_keys(load_table(spark, base, "companies"))


COMPANY_CANDIDATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct FROM companies "
    f"HAVING count({c}) = count(*) AND count(DISTINCT {c}) = count(*)"
    for c in ["permalink", "name", "homepage_url", "category_list", "status", "country_code", "state_code", "region", "city", "founded_at"]
)


# ---------------------------------------------------------------- funding type

def type_means(r: DataFrame, types: list[str] = CANDIDATE_TYPES) -> DataFrame:
    per = r.where(F.col("funding_round_type").isin(*types)).groupBy("funding_round_type").agg(
        F.count("raised_amount_usd").alias("n_rounds"), F.avg("raised_amount_usd").alias("avg_amount")
    )
    chosen = F.coalesce((F.col("avg_amount") > LOW) & (F.col("avg_amount") < HIGH), F.lit(False))
    return per.withColumn("chosen", chosen)


def chosen_type(means: DataFrame) -> str | None:
    """The type within the bounds that has the most rounds, or None if no type is."""
    first = means.where("chosen").orderBy(F.desc("n_rounds"), "funding_round_type").first()
    return first["funding_round_type"] if first else None


def funding_type_choice(spark: SparkSession, base: str) -> DataFrame:
    """Mean round size of four funding types, and which lie strictly within 5-15 million."""
    return type_means(rounds(spark, base))


FUNDING_TYPE_CHOICE_SQL = """
SELECT funding_round_type, count(raised_amount_usd) AS n_rounds, avg(raised_amount_usd) AS avg_amount,
       coalesce(avg(raised_amount_usd) > 5000000 AND avg(raised_amount_usd) < 15000000, false) AS chosen
FROM funding_rounds WHERE funding_round_type IN ('venture', 'angel', 'seed', 'private_equity')
GROUP BY 1
"""


# ---------------------------------------------------------------- countries

def country_totals(r: DataFrame, c: DataFrame, round_type: str | None = VENTURE) -> DataFrame:
    v = r.where((F.col("funding_round_type") == F.lit(round_type)) & F.col("raised_amount_usd").isNotNull())
    cc = c.where(F.col("country_code").isNotNull()).select(F.col("permalink").alias("company_permalink"), "country_code")
    return v.join(cc, "company_permalink").groupBy("country_code").agg(F.sum("raised_amount_usd").alias("total_amount"))


def top_countries(r: DataFrame, c: DataFrame, n: int = 9, round_type: str | None = VENTURE) -> DataFrame:
    ranked = top_n(country_totals(r, c, round_type), [F.desc("total_amount"), F.asc("country_code")], n)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "country_code", "total_amount")


def top_countries_by_funding(spark: SparkSession, base: str) -> DataFrame:
    """The nine countries that received the most venture money."""
    return top_countries(rounds(spark, base), companies(spark, base))


TOP_COUNTRIES_BY_FUNDING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, country_code) AS INT) AS rank, country_code, total_amount
FROM (SELECT c.country_code, sum(r.raised_amount_usd) AS total_amount
      FROM funding_rounds r JOIN companies c ON lower(r.company_permalink) = lower(c.permalink)
      WHERE r.funding_round_type = 'venture' AND r.raised_amount_usd IS NOT NULL AND c.country_code IS NOT NULL
      GROUP BY 1)
ORDER BY rank LIMIT 9
"""


def english_countries(top: DataFrame, n: int = 3) -> DataFrame:
    eng = top.where(F.col("country_code").isin(*ENGLISH_SPEAKING))
    # At most nine rows: a global window is fine.
    w = Window.orderBy("rank")
    return eng.withColumn("english_rank", F.row_number().over(w)).where(F.col("english_rank") <= n).select(
        F.col("english_rank").cast("int").alias("english_rank"), "country_code", "total_amount"
    )


def english_top_countries(spark: SparkSession, base: str) -> DataFrame:
    """The first three English-speaking countries among the top nine."""
    return english_countries(top_countries_by_funding(spark, base))


ENGLISH_TOP_COUNTRIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rank) AS INT) AS english_rank, country_code, total_amount
FROM ({TOP_COUNTRIES_BY_FUNDING_SQL})
WHERE country_code IN ({", ".join(f"'{c}'" for c in ENGLISH_SPEAKING)})
ORDER BY rank LIMIT 3
"""


# ---------------------------------------------------------------- sectors

def repaired_sector_map(sector_map: DataFrame) -> DataFrame:
    """Repaired category names and the one sector column holding 1."""
    sector = F.coalesce(*[F.when(F.col(c) == 1, F.lit(c)) for c in SECTOR_COLUMNS])
    return sector_map.select(repair_na_zero("category_list").alias("category_list"), sector.alias("main_sector"))


def sector_map_repair(spark: SparkSession, base: str) -> DataFrame:
    """Sector map with repaired names, one main sector per category."""
    return repaired_sector_map(load_table(spark, base, "sector_map"))


SECTOR_MAP_REPAIR_SQL = f"""
SELECT regexp_replace(regexp_replace(category_list, '^0', 'Na'), '([A-Za-z])0', '\\1na', 'g') AS category_list,
       CASE {" ".join(f"WHEN {c} = 1 THEN '{c}'" for c in SECTOR_COLUMNS)} END AS main_sector
FROM sector_map
"""


def main_sectors(c: DataFrame, sector_map: DataFrame) -> DataFrame:
    """``(permalink, primary_category, main_sector)`` per company.

    The repaired map is a fixed table with one row per category: broadcast.
    Categories are matched case-insensitively.
    """
    lookup = (
        repaired_sector_map(sector_map)
        .where(F.col("category_list").isNotNull())
        .groupBy(F.lower("category_list").alias("_cat"))
        .agg(F.min("main_sector").alias("main_sector"))
    )
    comp = c.select("permalink", first_token("category_list", "|").alias("primary_category"))
    j = comp.join(F.broadcast(lookup), F.lower(comp["primary_category"]) == lookup["_cat"], "left")
    sector = F.when(F.col("primary_category").isNull(), F.lit("blanks")).otherwise(F.col("main_sector"))
    return j.select("permalink", "primary_category", sector.alias("main_sector"))


def company_main_sector(spark: SparkSession, base: str) -> DataFrame:
    """Each company's primary category and main sector."""
    return main_sectors(companies(spark, base), load_table(spark, base, "sector_map"))


COMPANY_MAIN_SECTOR_SQL = f"""
WITH m AS (SELECT lower(category_list) AS cat, min(main_sector) AS main_sector
           FROM ({SECTOR_MAP_REPAIR_SQL}) WHERE category_list IS NOT NULL GROUP BY 1),
c AS (SELECT lower(permalink) AS permalink, nullif(split_part(category_list, '|', 1), '') AS primary_category FROM companies)
SELECT c.permalink, c.primary_category,
       CASE WHEN c.primary_category IS NULL THEN 'blanks' ELSE m.main_sector END AS main_sector
FROM c LEFT JOIN m ON lower(c.primary_category) = m.cat
"""


def qualifying_rounds(spark: SparkSession, base: str, round_type: str | None = VENTURE) -> DataFrame:
    """Rounds of one type strictly within 5-15 million in the top three English countries, with sectors."""
    r = rounds(spark, base)
    c = companies(spark, base)
    countries = english_countries(top_countries(r, c, round_type=round_type)).select("country_code")
    v = r.where((F.col("funding_round_type") == F.lit(round_type)) & (F.col("raised_amount_usd") > LOW) & (F.col("raised_amount_usd") < HIGH))
    # At most three countries: a broadcast semi-join with a fixed bound.
    comp = c.join(F.broadcast(countries), "country_code", "left_semi").select("permalink", "name", "country_code")
    sectors = main_sectors(c, load_table(spark, base, "sector_map")).where(F.col("main_sector").isNotNull())
    comp = comp.join(sectors.select("permalink", "main_sector"), "permalink")
    return v.join(comp.withColumnRenamed("permalink", "company_permalink"), "company_permalink")


def sector_summary(q: DataFrame) -> DataFrame:
    per = q.groupBy("country_code", "main_sector").agg(
        F.count(F.lit(1)).alias("n_investments"), F.sum("raised_amount_usd").alias("total_amount")
    )
    w = Window.partitionBy("country_code")
    return per.withColumn("country_investments", F.sum("n_investments").over(w)).withColumn("country_amount", F.sum("total_amount").over(w))


def country_sector_summary(spark: SparkSession, base: str) -> DataFrame:
    """Qualifying rounds counted and summed by country and main sector, with country totals."""
    return sector_summary(qualifying_rounds(spark, base))


_QUALIFYING_SQL = f"""
WITH ms AS ({COMPANY_MAIN_SECTOR_SQL}),
top3 AS ({ENGLISH_TOP_COUNTRIES_SQL}),
q AS (SELECT r.raised_amount_usd, lower(r.company_permalink) AS permalink, c.name, c.country_code, ms.main_sector
      FROM funding_rounds r
      JOIN companies c ON lower(r.company_permalink) = lower(c.permalink)
      JOIN ms ON ms.permalink = lower(c.permalink)
      WHERE r.funding_round_type = 'venture' AND r.raised_amount_usd > 5000000 AND r.raised_amount_usd < 15000000
        AND c.country_code IN (SELECT country_code FROM top3) AND ms.main_sector IS NOT NULL),
s AS (SELECT country_code, main_sector, count(*) AS n_investments, sum(raised_amount_usd) AS total_amount
      FROM q GROUP BY 1, 2)
"""

COUNTRY_SECTOR_SUMMARY_SQL = _QUALIFYING_SQL + """
SELECT *, sum(n_investments) OVER (PARTITION BY country_code) AS country_investments,
       sum(total_amount) OVER (PARTITION BY country_code) AS country_amount
FROM s
"""


def top_sectors(summary: DataFrame, n: int = 3) -> DataFrame:
    order = [F.desc("n_investments"), F.desc("total_amount"), F.asc("main_sector")]
    top = top_n_per_group(summary, ["country_code"], order, n)
    return top.select("country_code", F.col("rank").cast("int").alias("rank"), "main_sector", "n_investments", "total_amount")


def top_sectors_per_country(spark: SparkSession, base: str) -> DataFrame:
    """The three main sectors with most qualifying investments in each country."""
    return top_sectors(country_sector_summary(spark, base))


TOP_SECTORS_PER_COUNTRY_SQL = _QUALIFYING_SQL + """
SELECT country_code, CAST(rank AS INT) AS rank, main_sector, n_investments, total_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY n_investments DESC, total_amount DESC, main_sector) AS rank
  FROM s) WHERE rank <= 3
"""


def top_companies(q: DataFrame, sectors: DataFrame, n_sectors: int = 2) -> DataFrame:
    chosen = sectors.where(F.col("rank") <= n_sectors).select("country_code", "main_sector", F.col("rank").alias("sector_rank"))
    per = (
        q.join(F.broadcast(chosen), ["country_code", "main_sector"])
        .groupBy("country_code", "sector_rank", "main_sector", "company_permalink")
        .agg(F.any_value("name").alias("name"), F.sum("raised_amount_usd").alias("total_amount"))
    )
    best = top_n_per_group(per, ["country_code", "sector_rank"], [F.desc("total_amount"), F.asc("company_permalink")], 1)
    return best.select("country_code", "sector_rank", "main_sector", F.col("company_permalink").alias("permalink"), "name", "total_amount")


def top_company_per_sector(spark: SparkSession, base: str) -> DataFrame:
    """In each country's first and second sector, the company that got the most qualifying money."""
    q = qualifying_rounds(spark, base)
    return top_companies(q, top_sectors(sector_summary(q)))


TOP_COMPANY_PER_SECTOR_SQL = _QUALIFYING_SQL + """,
ts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY country_code
                      ORDER BY n_investments DESC, total_amount DESC, main_sector) AS rank FROM s) WHERE rank <= 2),
pc AS (SELECT q.country_code, CAST(ts.rank AS INT) AS sector_rank, q.main_sector, q.permalink,
              any_value(q.name) AS name, sum(q.raised_amount_usd) AS total_amount
       FROM q JOIN ts USING (country_code, main_sector) GROUP BY 1, 2, 3, 4)
SELECT country_code, sector_rank, main_sector, permalink, name, total_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY country_code, sector_rank ORDER BY total_amount DESC, permalink) AS k FROM pc)
WHERE k = 1
"""


# ---------------------------------------------------------------- the whole analysis

def investment_funnel(spark: SparkSession, base: str) -> DataFrame:
    """The funnel from raw rounds to type, countries, sectors and top companies.

    ``(step, item, detail, metric, value)`` in one long table. Countries, sectors and
    companies are those of the chosen type; without one these steps have no rows.
    """

    def step(df: DataFrame, name: str, item: str, detail: str | None, metrics: list[str]) -> DataFrame:
        d = F.col(detail).cast("string") if detail else F.lit(None).cast("string")
        return df.select(
            F.lit(name).alias("step"),
            F.col(item).cast("string").alias("item"),
            d.alias("detail"),
            F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])).alias("m"),
        ).select("step", "item", "detail", "m.metric", "m.value")

    r, c = rounds(spark, base), companies(spark, base)
    means = type_means(r)
    kind = chosen_type(means)
    types = means.withColumn("chosen", F.col("chosen").cast("int"))
    top9 = top_countries(r, c, round_type=kind)
    q = qualifying_rounds(spark, base, kind)
    summary = sector_summary(q)
    sectors = top_sectors(summary)
    parts = [
        step(types, "funding_type", "funding_round_type", None, ["n_rounds", "avg_amount", "chosen"]),
        step(top9, "top_countries", "country_code", None, ["rank", "total_amount"]),
        step(english_countries(top9), "english_countries", "country_code", None, ["english_rank", "total_amount"]),
        step(summary, "country_sectors", "country_code", "main_sector", ["n_investments", "total_amount"]),
        step(sectors, "top_sectors", "country_code", "main_sector", ["rank", "n_investments"]),
        step(top_companies(q, sectors), "top_companies", "country_code", "permalink", ["sector_rank", "total_amount"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- categories over time

def category_trend(r: DataFrame, c: DataFrame) -> DataFrame:
    """Rounds and money per year for every category that a round's company names.

    Rounds are added up per company and year before they meet the companies, so a company
    with very many rounds joins as a few rows. Companies whose keys differ only in case
    count as one, with the categories of all.
    """
    r = r.select("company_permalink", F.year(parse_date("funded_at")).alias("year"), "raised_amount_usd")
    yearly = r.groupBy("company_permalink", "year").agg(F.count(F.lit(1)).alias("n_rounds"), F.sum("raised_amount_usd").alias("raised"))
    named = F.explode(F.split(F.lower("category_list"), "[|]")).alias("category")
    named = c.select(F.col("permalink").alias("company_permalink"), named).withColumn("category", F.trim("category"))
    joined = yearly.join(named.where("category <> ''").distinct(), "company_permalink", "left")
    per = joined.groupBy("category", "year").agg(F.sum("n_rounds").alias("n_rounds"), F.coalesce(F.sum("raised"), F.lit(0.0)).alias("total_raised"))
    totals = yearly.groupBy(F.col("year").alias("_year")).agg(F.sum("n_rounds").alias("_all"))
    shared = per.join(totals, F.col("year").eqNullSafe(F.col("_year")))
    return shared.select("category", "year", "n_rounds", "total_raised", (F.col("n_rounds") / F.col("_all")).alias("share"))


def category_funding_trend(spark: SparkSession, base: str) -> DataFrame:
    """Money raised per company category and year, each category of a company counted."""
    return category_trend(rounds(spark, base), companies(spark, base))


CATEGORY_FUNDING_TREND_SQL = """
WITH r AS (SELECT funding_round_permalink AS id, lower(company_permalink) AS k, raised_amount_usd AS usd,
                  year(try_strptime(funded_at, '%d-%m-%Y')) AS year FROM funding_rounds),
c AS (SELECT DISTINCT k, trim(piece) AS category
      FROM (SELECT lower(permalink) AS k, unnest(string_split(lower(category_list), '|')) AS piece FROM companies) WHERE trim(piece) <> ''),
n AS (SELECT year, count(*) AS n FROM r GROUP BY 1)
SELECT c.category, CAST(r.year AS INT) AS year, count(*) AS n_rounds, coalesce(sum(usd), 0) AS total_raised, count(*) / any_value(n.n) AS share
FROM r LEFT JOIN c USING (k) JOIN n ON n.year IS NOT DISTINCT FROM r.year GROUP BY 1, 2
"""
