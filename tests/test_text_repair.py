"""Tests for city name repair and opening hours parsing. The misspelled names are synthetic."""

import random
from collections import defaultdict
from itertools import combinations

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit

from chargegap.functions import spelling
from chargegap.operators import access, city_repair
from chargegap.operators.name_blocks import with_name_blocks
from chargegap.queries import stations as station_queries
from chargegap.queries.repairs import region_summary_repaired
from tests.builders import make_clean_stations, make_station, create_df
from tests.comparing import assert_same_rows, table_to_tuples

ALL_DAYS = range(7)


def make_city_stations(city, count, latitude=35.0, zip="90001"):
    return [
        make_station(n, city=city, zip=zip, latitude=latitude + n / 1000)
        for n in range(count)
    ]


def get_hours_of_week(days, start_hour, end_hour):
    return {
        (day * 24 + hour) % 168 for day in days for hour in range(start_hour, end_hour)
    }


def generate_typos(word):
    for i, char in enumerate(word):
        if char.isalpha():
            yield from (
                word[:i] + replacement + word[i + 1 :] for replacement in ("", "a", "b")
            )
        if word[i : i + 2].isalpha():
            yield word[:i] + word[i : i + 2][::-1] + word[i + 2 :]


def test_words_share_a_block_iff_one_edit_apart(spark):
    rng = random.Random(1)
    words = {"".join(rng.choices("aaabbb7", k=rng.randrange(5, 8))) for _ in range(300)}
    words_df = create_df(spark, "word string", [(word,) for word in words])
    blocks = defaultdict(set)
    for word, block in table_to_tuples(with_name_blocks(words_df, "word")):
        blocks[word].add(block)
    blocking_keys = dict(
        table_to_tuples(
            words_df.withColumn("parts", spelling.typo_blocking_keys(col("word")))
        )
    )
    for left, right in combinations(words, 2):
        is_typo = left in generate_typos(right) or right in generate_typos(left)
        assert bool(blocks[left] & blocks[right]) == is_typo, (left, right)
        assert not is_typo or set(blocking_keys[left]) & set(blocking_keys[right]), (
            left,
            right,
        )


def test_rare_spellings_map_to_nearby_canonical_city(spark):
    expected = {
        "San Fernby": ("San Fernby", "none"),
        "Sanfernby": ("San Fernby", "format"),
        "San  Férnby, Ca": ("San Fernby", "format"),
        "San Ferby": ("San Fernby", "typo"),
        "San Fernyb": ("San Fernby", "typo"),
        "San Ferrnby": ("San Fernby", "typo"),
        "San Farnby": ("San Fernby", "typo"),
        "San Farby": ("San Farby", "none"),
        "Mill Camp 6": ("Mill Camp 6", "none"),
    }
    rows = (
        make_city_stations("San Fernby", 12)
        + make_city_stations("Mill Camp 5", 12)
        + make_city_stations(None, 2)
    )
    rows += [row for name in expected for row in make_city_stations(name, 1) * 50]
    rows += make_city_stations("San Bernby", 6) + make_city_stations(
        "San Kernby", 1, latitude=40.0, zip="95000"
    )
    rows += make_city_stations("San Dernby", 1) + make_city_stations(
        "San Dernby", 2, latitude=38.0, zip="93000"
    )
    unchanged_cities = ("Mill Camp 5", "San Bernby", "San Kernby", "San Dernby")
    expected |= {name: (name, "none") for name in unchanged_cities}
    stations_df = make_clean_stations(spark, rows)

    repairs_df = city_repair.find_city_repairs(stations_df)
    assert {row[0]: row[1:3] for row in table_to_tuples(repairs_df)} == expected
    regions_df = (
        city_repair.apply_city_repairs(stations_df, repairs_df)
        .select("region")
        .distinct()
    )
    assert {name for (name,) in table_to_tuples(regions_df)} == {
        None,
        *[canonical for canonical, _ in expected.values()],
    }


def test_repairs_typos_injected_into_real_city_names(spark, medium_data):
    stations_df = station_queries.stations_clean(spark, medium_data)
    large_cities_df = (
        stations_df.groupBy("city")
        .agg(count_distinct("id").alias("ids"))
        .filter("ids >= 20")
    )
    examples_df = stations_df.join(large_cities_df, "city", "left_semi").filter(
        "latitude BETWEEN 32 AND 42"
    )
    rng, rows, expected = random.Random(1), [], {}
    for row in {
        row.city: row for row in examples_df.orderBy("id", "latitude").collect()
    }.values():
        index = rng.choice([n for n, char in enumerate(row.city) if char.islower()])
        typo = row.city[:index] + "xq"[row.city[index] == "x"] + row.city[index + 1 :]
        expected[typo] = row.city
        rows.append(
            make_station(
                city=typo, zip=row.zip, latitude=row.latitude, longitude=row.longitude
            )
        )

    repairs_df = city_repair.find_city_repairs(
        stations_df.unionByName(make_clean_stations(spark, rows))
    )
    actual = {row[0]: row[1] for row in table_to_tuples(repairs_df)}
    assert len(expected) > 50
    assert sum(actual[typo] == name for typo, name in expected.items()) >= 0.98 * len(
        expected
    )
    assert all(actual[name] == name for name in {*expected.values(), *actual.values()})


def test_repair_merges_regions_and_preserves_port_totals(spark, small_data):
    aggregates = [F.count("*"), F.sum("level2_ports"), F.sum("dcfc_ports")]
    before = station_queries.region_summary(spark, small_data).agg(*aggregates).first()
    after = region_summary_repaired(spark, small_data).agg(*aggregates).first()
    assert after[0] < before[0] and after[1:] == before[1:]


def test_parses_opening_hours(spark):
    all_hours = get_hours_of_week(ALL_DAYS, 0, 24)
    public = {
        "24/7": all_hours,
        "Open all day, every day": all_hours,
        'Always open; use the "visitor" gate': all_hours,
        "24 hours daily": all_hours,
        "6am-10pm every day": get_hours_of_week(ALL_DAYS, 6, 22),
        "Mon-Fri 07:00-19:00": get_hours_of_week(range(5), 7, 19),
        "Mon-Fri 8am-6pm; Sat 9am-1pm; closed Sun": get_hours_of_week(range(5), 8, 18)
        | get_hours_of_week([5], 9, 13),
        "Mon-Sat 5:30am-11pm\nSun 8am-8pm": get_hours_of_week(range(6), 6, 23)
        | get_hours_of_week([6], 8, 20),
        "Dawn to dusk": get_hours_of_week(ALL_DAYS, 6, 18),
        "Sunday 10 P.M. to 5 a.m.": get_hours_of_week([6], 22, 29),
        "Fri-Mon noon-midnight": get_hours_of_week([4, 5, 6, 0], 12, 24),
        "Tues, Thurs: 9-11am and 1-5pm": get_hours_of_week([1, 3], 9, 11)
        | get_hours_of_week([1, 3], 13, 17),
        "9am-5pm weekdays, 10am-2pm weekends": get_hours_of_week(range(5), 9, 17)
        | get_hours_of_week([5, 6], 10, 14),
        "24/7, closed on Sundays": get_hours_of_week(range(6), 0, 24),
        "8am-6pm; closed 12:30pm-1pm": get_hours_of_week(ALL_DAYS, 8, 12)
        | get_hours_of_week(ALL_DAYS, 13, 18),
        "24/7; closed on public holidays": all_hours,
        "9:15am-9:45am": set(),
        "Mind the gate. " * 2_000 + "Sat 9am-10am": get_hours_of_week([5], 9, 10),
    }
    restricted = [
        "Guests only, ask at the desk",
        "10pm-5am, permit holders",
        "Private; 24/7",
    ]
    unknown = [
        "During showroom hours",
        "Staff cars come first before noon. Use bays 1-4.",
        None,
    ]
    expected = {
        text: ("public", sorted(open_hours)) for text, open_hours in public.items()
    }
    expected |= dict.fromkeys(restricted, ("restricted", []))
    expected |= dict.fromkeys(unknown, ("unknown", []))

    schedules_df = create_df(
        spark, "access_days_time string", [(text,) for text in expected]
    )
    assert {
        row[0]: row[1:] for row in table_to_tuples(access.parse_schedules(schedules_df))
    } == expected


def test_common_schedule_formats_are_parsed_or_marked_unknown(spark):
    weekly_hours = {
        "Closed Sun, Mon-Sat 8am-6pm": 60,
        "8am-5pm M-F": 45,
        "Mon-Fri 9:00-5:00": 40,
        "8am-6pm daily, 24 hour hotline": 70,
        "Mon-Fri 8am-6pm, closed Sat, Sun 10am-4pm": 56,
        "24 hours daily; private lot open to the public": 168,
        "7am-9pm M-Th, 7am-5pm Fri": 66,
        "Mo-Fr 08:00-18:00, Sa 09:00-13:00": 54,
        "Open 24 hours a day, 7 days a week": 168,
        "24-hour access with 4 hour limit": 168,
        "Daily 6am-10pm except Sundays": 96,
        "8am-6pm daily, Sun 10am-4pm": 66,
        "9am-5pm; closed Sat, Sun": 40,
        "Mon. - Fri.: 8.30am - 5 p.m.": 40,
        "Weekdays 8am-6pm. Weekends closed.": 50,
        "Mon, Wed, and Fri 1:00-5pm": 12,
        "22:00-6:00": 56,
        "10:00-02:00": 112,
        "24/7; closed Tue 2am-4am": 166,
        "Closed Sundays. 8am-6pm": 60,
    }
    partially_parseable = [
        "Mon-Fri 8am-6pm; Sat by appointment",
        "Mon-Fri 8am-6pm, Thursdays until 9pm",
        "6am-10pm May to September",
        "24 hours in summer",
        "8am-5pm, closed for lunch",
        "First Saturday 9am-1pm",
        "8am-5pm T-S",
        "Call the 24/7 helpline",
        "Parking for up to 24 hours",
    ]
    expected = {text: ("public", total) for text, total in weekly_hours.items()}
    expected |= dict.fromkeys(partially_parseable, ("unknown", 0))
    expected["Private lot, not open to the public; 24/7"] = ("restricted", 0)

    schedules_df = create_df(
        spark, "access_days_time string", [(text,) for text in expected]
    )
    parsed_rows = table_to_tuples(access.parse_schedules(schedules_df))
    assert {
        text: (access_type, len(open_hours))
        for text, access_type, open_hours in parsed_rows
    } == expected


def test_generated_schedules_round_trip(spark):
    rng = random.Random(2)
    day_names = (
        "Monday",
        "Tuesday",
        "Wednesday",
        "Thursday",
        "Friday",
        "Saturday",
        "Sunday",
    )

    def format_hour(hour):
        return rng.choice(
            (f"{hour % 24:02}:00", f"{(hour - 1) % 12 + 1}{'ap'[hour // 12 % 2]}m")
        )

    expected = {}
    for _ in range(300):
        clauses, open_hours = [], set()
        for _ in range(rng.randrange(1, 4)):
            first_day, start_hour = rng.randrange(7), rng.randrange(24)
            last_day, end_hour = first_day + rng.randrange(
                7
            ), start_hour + rng.randrange(1, 24)
            separator, name_length = rng.choice(("-", " – ", " to ")), rng.choice(
                (3, 9)
            )
            day_range = separator.join(
                day_names[day % 7][:name_length]
                for day in sorted({first_day, last_day})
            )
            clauses.append(
                f"{day_range} {format_hour(start_hour)}{separator}{format_hour(end_hour)}"
            )
            open_hours |= get_hours_of_week(
                range(first_day, last_day + 1), start_hour, end_hour
            )
        expected[rng.choice(("; ", "\n", ", ")).join(clauses)] = (
            "public",
            sorted(open_hours),
        )

    schedules_df = create_df(
        spark, "access_days_time string", [(text,) for text in expected]
    )
    assert {
        row[0]: row[1:] for row in table_to_tuples(access.parse_schedules(schedules_df))
    } == expected


def test_hourly_coverage_splits_ports_by_access_status(spark):
    schedules = ["24/7", "Mon 8am-9am", "Guests only", None]
    rows = [
        make_station(n, 10**n, 1, access_days_time=text, city=None)
        for n, text in enumerate(schedules)
    ]
    coverage_df = access.compute_hourly_coverage(make_clean_stations(spark, rows))
    assert coverage_df.count() == 168
    assert_same_rows(
        coverage_df.filter("hour_of_week IN (8, 32)"),
        [
            (None, 8, "mon", 8, 13, 11, 2, 2, 0, 101, 1001, 1115),
            (None, 32, "tue", 8, 2, 1, 1, 2, 11, 101, 1001, 1115),
        ],
    )


def test_hourly_coverage_reconciles_with_region_port_totals(spark, small_data):
    total_ports_expr = "open_ports + closed_ports + restricted_ports + unknown_ports"
    coverage_df = station_queries.access_hours_coverage(spark, small_data)
    summary_df = station_queries.region_summary(spark, small_data)
    assert_same_rows(
        coverage_df.groupBy("region", expr(total_ports_expr)).count(),
        summary_df.select("region", "ports_total", lit(168)),
    )
