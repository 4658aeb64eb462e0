"""DuckDB SQL equivalents of the domain and game reports."""

_ENTRY_CTES = """
entries AS (
    SELECT DISTINCT split_part(line, ',', 1)::BIGINT AS rank, split_part(line, ',', 2) AS domain,
        string_split(domain, '.')[-1] AS zone
    FROM domain_lines WHERE regexp_full_match(line, '[0-9]{1,18},[^,]+'))"""

DOMAIN_REPORT = f"""
WITH {_ENTRY_CTES}
(SELECT 'top_zone' AS section, zone AS item, count(DISTINCT domain) AS amount
    FROM entries GROUP BY zone ORDER BY amount DESC, zone LIMIT 10)
UNION ALL SELECT 'longest', domain, rank FROM entries
    WHERE length(domain) = (SELECT max(length(domain)) FROM entries)
UNION ALL SELECT 'match', domain, rank FROM entries WHERE domain LIKE '%lumora_test%'"""

ZONE_TOP_DOMAINS = f"""
WITH {_ENTRY_CTES}
SELECT zone, (row_number() OVER (PARTITION BY zone ORDER BY min(rank), domain))::INT AS place,
    domain, min(rank) AS best_rank, count(*) OVER (PARTITION BY zone) AS zone_domains
FROM entries GROUP BY zone, domain QUALIFY place <= 10"""

_COMPLETE_SALES = "FROM game_sales WHERE COLUMNS(*) IS NOT NULL"

GAME_YEAR_RECORDS = f"FROM ({_COMPLETE_SALES}) WHERE year = 2008"

_EU_OVER_JP = "count(DISTINCT name) FILTER (eu_sales > jp_sales)"

_RANKING_CTES = f"""
sales AS ({_COMPLETE_SALES}),
winners AS (
    SELECT year, question,
        (row_number() OVER (PARTITION BY year, question ORDER BY amount DESC, answer))::INT
            AS place,
        answer, amount
    FROM (
        SELECT year, 'top_title' AS question, name AS answer, sum(global_sales)::DOUBLE AS amount
            FROM sales GROUP BY ALL
        UNION ALL SELECT year, 'top_genre_eu', genre, sum(eu_sales) FROM sales GROUP BY ALL
        UNION ALL SELECT year, 'top_hit_platform_na', platform, count(DISTINCT name)
            FROM sales WHERE na_sales > 1 GROUP BY ALL
        UNION ALL SELECT year, 'top_publisher_jp', publisher, sum(100 * jp_sales) / (100 * count(*))
            FROM sales GROUP BY ALL)
    QUALIFY place <= CASE question WHEN 'top_genre_eu' THEN 3 ELSE 1 END)"""

GAME_SALES_REPORT = f"""
WITH {_RANKING_CTES}
SELECT * EXCLUDE year FROM winners WHERE year = 2008
UNION ALL SELECT 'titles_eu_over_jp', 1, NULL, {_EU_OVER_JP} FROM sales WHERE year = 2008"""

GAME_RANKINGS_BY_YEAR = f"""
WITH {_RANKING_CTES}
SELECT year, max(answer) FILTER (question = 'top_title') AS top_title,
    max(answer) FILTER (question = 'top_genre_eu' AND place = 1) AS eu_genre_1,
    max(answer) FILTER (place = 2) AS eu_genre_2, max(answer) FILTER (place = 3) AS eu_genre_3,
    max(answer) FILTER (question = 'top_hit_platform_na') AS top_hit_platform,
    max(answer) FILTER (question = 'top_publisher_jp') AS top_publisher_jp,
    (SELECT {_EU_OVER_JP} FROM sales WHERE sales.year = winners.year) AS titles_eu_over_jp
FROM winners GROUP BY year"""
