"""Building blocks for the plain SQL (DuckDB) that tests compare queries with.

The SQL states what a query returns in plain SQL over the exported
tables (registered as views under their table names).  Rounding is written
with integer arithmetic so both engines agree on half-up ties exactly.
"""

AS_OF_SQL = "TIMESTAMPTZ '2026-05-18 00:00:00+00'"


def pct_sql(num: str, den: str) -> str:
    """round(100*num/den, 1) half-up as DOUBLE; NULL when den = 0."""
    return (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
            f"CAST(sign({num}) * sign({den}) * ((2000 * abs(CAST({num} AS HUGEINT)) + abs({den})) "
            f"// (2 * abs(CAST({den} AS HUGEINT)))) AS DOUBLE) / 10 END)")


def money_per_sql(amount: str, count: str) -> str:
    """round(amount/count, 2) half-up as DECIMAL(28,2)."""
    cents = f"CAST(({amount}) * 100 AS HUGEINT)"
    return (f"CAST(CAST(sign({cents}) * ((2 * abs({cents}) + ({count})) // (2 * ({count}))) "
            f"AS DECIMAL(38,0)) / 100 AS DECIMAL(28,2))")


def utc(ts: str) -> str:
    return f"timezone('UTC', {ts})"


def slot_sql(ts: str) -> str:
    return (f"(CASE hour({utc(ts)}) WHEN 11 THEN 'matinee' WHEN 15 THEN 'afternoon' "
            f"WHEN 19 THEN 'evening' WHEN 22 THEN 'late' ELSE 'other' END)")


# Showtime occupancy as a CTE chain named "occ" (no trailing SELECT).
OCCUPANCY_CTE = f"""
bs_distinct AS (SELECT DISTINCT * FROM booking_seats),
sales AS (
  SELECT showtime_id, count(*) AS seats_sold, sum(price) AS revenue
  FROM bs_distinct GROUP BY showtime_id),
occ_base AS (
  SELECT s.showtime_id, s.movie_id, m.title, m.genre, a.theater_id, t.name AS theater_name, t.city,
         s.auditorium_id, a.name AS auditorium_name, s.starts_at,
         CAST({utc('s.starts_at')} AS DATE) AS show_date,
         dayname({utc('s.starts_at')}) AS day_of_week,
         {slot_sql('s.starts_at')} AS time_slot,
         CAST(a.row_count * a.seats_per_row AS INTEGER) AS capacity,
         CAST(coalesce(x.seats_sold, 0) AS BIGINT) AS seats_sold,
         CAST(coalesce(x.revenue, 0) AS DECIMAL(18,2)) AS revenue,
         s.price_standard, s.price_premium,
         s.starts_at < {AS_OF_SQL} AS is_settled
  FROM showtimes s
  JOIN movies m ON m.movie_id = s.movie_id
  JOIN auditoriums a ON a.auditorium_id = s.auditorium_id
  JOIN theaters t ON t.theater_id = a.theater_id
  LEFT JOIN sales x ON x.showtime_id = s.showtime_id),
occ AS (
  SELECT showtime_id, movie_id, title, genre, theater_id, theater_name, city, auditorium_id,
         auditorium_name, starts_at, show_date, day_of_week, time_slot, capacity, seats_sold,
         CAST(capacity - seats_sold AS BIGINT) AS seats_available,
         {pct_sql('seats_sold', 'capacity')} AS occupancy_pct,
         revenue, price_standard, price_premium,
         coalesce({pct_sql('seats_sold', 'capacity')} >= 95, false) AS is_sellout,
         is_settled
  FROM occ_base)"""

# Demand by movie x theater x slot, as CTE "demand" following OCCUPANCY_CTE.
DEMAND_CTE = OCCUPANCY_CTE + f""",
demand_agg AS (
  SELECT movie_id, any_value(title) AS title, any_value(genre) AS genre, theater_id,
         any_value(theater_name) AS theater_name, any_value(city) AS city, time_slot,
         CAST(count(*) AS BIGINT) AS showtimes_offered,
         CAST(sum(capacity) AS BIGINT) AS seats_offered,
         CAST(sum(seats_sold) AS BIGINT) AS seats_sold,
         CAST(count(*) FILTER (WHERE is_sellout) AS BIGINT) AS sellouts,
         CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue
  FROM occ WHERE is_settled GROUP BY movie_id, theater_id, time_slot),
demand AS (
  SELECT movie_id, title, genre, theater_id, theater_name, city, time_slot, showtimes_offered,
         seats_offered, seats_sold, {pct_sql('seats_sold', 'seats_offered')} AS occupancy_pct,
         sellouts, {pct_sql('sellouts', 'showtimes_offered')} AS sellout_rate, revenue,
         {money_per_sql('revenue', 'showtimes_offered')} AS revenue_per_showtime
  FROM demand_agg)"""

REVENUE_BY_DAY_CTE = f"""
bs_distinct AS (SELECT DISTINCT * FROM booking_seats),
per_show AS (
  SELECT showtime_id, count(*) AS seats_sold, sum(price) AS revenue,
         count(DISTINCT booking_id) AS bookings
  FROM bs_distinct GROUP BY showtime_id),
rbd_base AS (
  SELECT CAST({utc('s.starts_at')} AS DATE) AS show_date, a.theater_id, t.name AS theater_name,
         t.city, s.starts_at, a.row_count * a.seats_per_row AS capacity,
         coalesce(p.seats_sold, 0) AS seats_sold, coalesce(p.revenue, 0) AS revenue,
         coalesce(p.bookings, 0) AS bookings
  FROM showtimes s
  JOIN auditoriums a ON a.auditorium_id = s.auditorium_id
  JOIN theaters t ON t.theater_id = a.theater_id
  LEFT JOIN per_show p ON p.showtime_id = s.showtime_id),
rbd_agg AS (
  SELECT show_date, theater_id, any_value(theater_name) AS theater_name, any_value(city) AS city,
         CAST(count(*) AS BIGINT) AS showtimes_offered, CAST(sum(bookings) AS BIGINT) AS bookings,
         CAST(sum(seats_sold) AS BIGINT) AS seats_sold, CAST(sum(capacity) AS BIGINT) AS seats_offered,
         CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue, max(starts_at) < {AS_OF_SQL} AS is_settled
  FROM rbd_base GROUP BY show_date, theater_id),
rbd AS (
  SELECT show_date, theater_id, theater_name, city, showtimes_offered, bookings, seats_sold,
         seats_offered, {pct_sql('seats_sold', 'seats_offered')} AS occupancy_pct, revenue, is_settled
  FROM rbd_agg)"""
