"""Small input tables covering the edge cases. All rows, including the malformed CSV lines, are synthetic."""

import csv
import io
import math
import random
from datetime import date, datetime

from lanecast.sources.tables import SOURCE_COLUMNS
from tests.support import HOUR, make_reading

NAN = float("nan")
STEADY, BUSY = 2**62 + 1, 2**62 + 2

WEATHER_CATEGORIES = ["Clear", "Clouds", "Rain", "Snow", "Mist"] * 6 + [
    *(
        "Thunderstorm",
        " RAIN\t",
        "\N{NO-BREAK SPACE}Fog",
        "Haze\N{IDEOGRAPHIC SPACE}",
        "Smoke",
        "Squall",
        "Dust",
    ),
    *("", "  ", "None", "NA", " NA", None),
]
DESCRIPTIONS = ["open sky", "wet flakes"] * 8 + [
    *(
        "Open Sky ",
        "FÖHN gusts",
        "föhn gusts",
        'fog, vis. "0.2" km',
        "`odd`.name\\",
        "two\nlines",
        "note " * 300,
    ),
    *("", "None", None),
]


def _generate_volume(rng, hour):
    """Return a traffic volume from a daily sinusoid with Gaussian noise."""
    return round(3000 - 2700 * math.cos(math.tau * (hour - 3) / 24) + rng.gauss(0, 120))


def _generate_station_readings(
    rng, station_id, start, n_hours, missing=0.0, faulty=0.01
):
    """Yield a station's hourly readings, skipping hours at rate ``missing`` and corrupting values at rate ``faulty``."""

    def maybe_corrupt(value, *faulty_values):
        return rng.choice(faulty_values) if rng.random() < faulty else value

    for step in range(n_hours):
        timestamp = start + step * HOUR
        volume = _generate_volume(rng, timestamp.hour)
        for _ in range(0 if rng.random() < missing else rng.choice([1, 1, 1, 2, 3])):
            yield make_reading(
                station_id=station_id,
                date_time=timestamp,
                holiday=maybe_corrupt(
                    rng.choice(["None", "NA", "", None]), "Lantern Night", " "
                ),
                temp=maybe_corrupt(round(rng.uniform(260, 300), 2), 0.0, NAN, None),
                rain_1h=maybe_corrupt(
                    rng.choice([0.0, 0.0, round(rng.expovariate(0.4), 2)]),
                    9000.0,
                    60.0,
                    -1.0,
                    NAN,
                    None,
                ),
                snow_1h=maybe_corrupt(0.0, 0.5, NAN, None),
                clouds_all=maybe_corrupt(rng.randrange(101), 255, None),
                weather_main=rng.choice(WEATHER_CATEGORIES),
                weather_description=rng.choice(DESCRIPTIONS),
                traffic_volume=maybe_corrupt(volume, 0, -1, 2 * volume, None),
                received_at=timestamp + rng.choice([1] * 20 + [24, 25, 700]) * HOUR,
            )


def _generate_readings(rng):
    rows = [
        *_generate_station_readings(rng, STEADY, datetime(2016, 12, 20), 420),
        *_generate_station_readings(
            rng, STEADY, datetime(2017, 12, 18), 480, faulty=0.002
        ),
        *_generate_station_readings(
            rng, BUSY, datetime(2017, 12, 15), 500, missing=0.003
        ),
        # Both DST transitions (skipped and repeated hours), and timestamps before the Unix epoch.
        *_generate_station_readings(rng, 3, datetime(2018, 3, 10), 60, faulty=0.2),
        *_generate_station_readings(rng, 4, datetime(2017, 11, 4), 60, missing=0.1),
        *_generate_station_readings(rng, -5, datetime(1969, 12, 30), 80),
        # A single reading; no valid temperature; null timestamps; categories first seen in the test period.
        make_reading(station_id=6),
        *(make_reading(hour, station_id=7, temp=0.0) for hour in range(5)),
        *[make_reading(station_id=8, date_time=None)] * 2,
        make_reading(
            station_id=3,
            date_time=datetime(2018, 6, 1),
            weather_main="Ash",
            weather_description="falling ash",
        ),
    ]
    # A temperature sensor outage that lasts for weeks and ends in the test period.
    temps = [None, 270.0, *[0.0] * 12, 290.0, NAN]
    rows += [
        make_reading(5000 + 100 * step, station_id=9, temp=temp)
        for step, temp in enumerate(temps)
    ]
    # Readings with timestamps not aligned to the hour, and one heavily duplicated reading.
    rows += [
        make_reading(
            hour,
            station_id=BUSY,
            temp=rng.choice([0.0, 275.5, 281.0]),
            traffic_volume=_generate_volume(rng, hour),
        )
        for hour in (rng.uniform(0, 30) for _ in range(150))
    ]
    rows += [make_reading(40, station_id=BUSY, traffic_volume=0)] * 400 + rng.sample(
        rows, 60
    )
    rng.shuffle(rows)
    return [{**row, "ingest_seq": (i - 100) * 10**15} for i, row in enumerate(rows)]


def csv_line(row):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        "NaN" if row[name] is NAN else row[name] for name in SOURCE_COLUMNS
    )
    return buffer.getvalue().replace("\n", " ")


def _generate_feed_lines(rng):
    header = ",".join(SOURCE_COLUMNS)
    lines = [
        csv_line(row)
        for row in _generate_station_readings(
            rng, STEADY, datetime(2018, 1, 4), 120, faulty=0.1
        )
    ]
    lines += [
        header,
        "\N{BYTE ORDER MARK}" + header,
        None,
        "",
        "   ",
        "# logger " * 400,
        lines[0] + ",",
        lines[0][:9],
    ]
    lines += [
        csv_line(make_reading(date_time=None)),
        csv_line(make_reading(clouds_all=2**31)),
        csv_line(make_reading(temp="9,5")),
    ]
    rng.shuffle(lines)
    return [
        {
            "line_id": line_no,
            "file_name": rng.choice(["a.csv", "A.csv", "b.csv"]),
            "line_no": line_no,
            "raw_line": line,
        }
        | {"station_id": STEADY, "received_at": datetime(2018, 2, 1)}
        for line_no, line in enumerate(lines + lines[:20], start=1)
    ]


def make_request(**overrides):
    """Build a valid forecast request, with optional field overrides."""
    return {
        "station_id": STEADY,
        "requested_at": datetime(2018, 1, 1, 7),
        "target_date": date(2018, 1, 1),
        "target_hour": 8,
        "is_holiday": False,
        "weather_label": "Clear",
        "weather_desc": "open sky",
        "temp_c": 15.0,
        "rain_1h": 0.0,
        "snow_1h": 0.0,
        "clouds_all": 0,
        **dict.fromkeys(["lag_1h", "lag_24h", "lag_168h", "roll_3h", "roll_24h"], 3000),
    } | overrides


def _generate_requests(rng):
    edge_case_values = {
        "station_id": [None, BUSY, 99],
        "target_date": [None, date(2012, 10, 1), date(2012, 10, 2), date(2018, 3, 11)],
        "target_hour": [None, -1, 24, 2],
        "is_holiday": [None, True],
        "weather_label": [
            None,
            "clear",
            " Rain",
            "Rain",
            "Smoke / Squall (Other)",
            "open sky",
        ],
        "weather_desc": [None, "Open sky", "Clear", "föhn gusts", "clear heavens"],
        "temp_c": [None, NAN, -40.0, 50.5],
        "rain_1h": [NAN, 43.8, 43.81, -0.5],
        "snow_1h": [None, 10.0, 10.1],
        "clouds_all": [None, 100, 101],
        "lag_1h": [None, -50, 7300, 900],
        "roll_24h": [None, 7301, 0],
    }
    rows = []
    for request_id in range(250):
        timestamp = datetime(2017, 12, 25) + rng.randrange(400) * HOUR
        base_fields = {
            "request_id": request_id,
            "requested_at": timestamp,
            "target_date": timestamp.date(),
            "target_hour": timestamp.hour,
        }
        overrides = {
            name: rng.choice(values)
            for name, values in edge_case_values.items()
            if rng.random() < 0.08
        }
        rows.append(make_request(**base_fields | overrides))
    return rows + rng.choices(rows, k=40)


def _generate_forecast_log(rng, readings):
    targets = rng.sample([row for row in readings if row["date_time"]], 250) + [
        make_reading(station_id=99)
    ]
    rows = [
        {
            "forecast_id": forecast_id,
            "station_id": target["station_id"],
            "model_name": rng.choice(["lr", "rf", "RF", "gbm"]),
            "date_time": target["date_time"],
            "issued_at": target["date_time"] - rng.choice([1, 2]) * HOUR,
            "prediction": rng.choice(
                [
                    None,
                    NAN,
                    -20.5,
                    1000.0,
                    *[rng.gauss(target["traffic_volume"] or 0, 300)] * 9,
                ]
            ),
        }
        for forecast_id, target in enumerate(rng.choices(targets, k=900))
    ]
    return rows + rng.sample(rows, 30)


def _generate_form_options():
    main_categories = {
        "Clear": "clear",
        "Rain": "rain",
        "Drizzle": "drizzle",
        "Smoke / Squall (Other)": "other",
    }
    descriptions = {
        "open sky": "open sky",
        "clear heavens": "open sky",
        "föhn gusts": "föhn gusts",
        "hail": "hail",
    }
    return [
        {"option_label": label, "form_field": field, "category": category}
        for field, options in {
            "weather_main": main_categories,
            "weather_description": descriptions,
        }.items()
        for label, category in options.items()
    ]


def _generate_events(rng):
    timestamps = [
        None,
        *(datetime(2024, 3, 1) + rng.uniform(0, 300) * HOUR for _ in range(4000)),
    ]
    return [
        {
            "ts": timestamp,
            "event_type": rng.choice(["view"] * 12 + ["View", "view ", None]),
        }
        for timestamp in timestamps
    ]


def generate_edge_case_tables():
    """Return the rows of each input table, keyed by table name."""
    rng = random.Random(7)
    readings = _generate_readings(rng)
    return {
        "readings": readings,
        "feed_lines": _generate_feed_lines(rng),
        "forecast_requests": _generate_requests(rng),
        "forecast_log": _generate_forecast_log(rng, readings),
        "form_options": _generate_form_options(),
        "events": _generate_events(rng),
    }
