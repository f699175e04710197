"""Small input tables covering edge cases. All data, including the corrupted text, is synthetic."""

import math
import random
from datetime import datetime, timedelta
from itertools import accumulate

from tests.brute_force.basics import FAULT_VALUE, format_clock
from tests.brute_force.studies import INDOOR_HEADERS, OUTDOOR_HEADERS
from tests.builders import (
    LOG_HEADER,
    make_log_body,
    make_log_name,
    make_workbook,
    write_tables,
)

LARGE_INT = 2**40
MISSING_VALUES = (None, math.nan, math.inf, -math.inf)
INVALID_CLOCKS = (
    None,
    "",
    "24:00:00",
    "1:2",
    "00:60:00",
    " 00:00:01",
    "00:00:01\n",
    "٠١:٠٢:٠٣",
    "001:00:00",
)
INVALID_CELLS = (
    "",
    "72F",
    "88d",
    "NaN",
    "inf",
    "1e999",
    "0x10",
    "1_0",
    ".",
    "-",
    "７１",
    '"70"',
)


def write_awkward_tables(folder):
    rng = random.Random(7)
    tables = {
        **_generate_master_tables(rng),
        **_files(rng),
        **_generate_logger_tables(rng),
        **_generate_study_tables(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(folder, **tables)


def generate_heating_curve(rng, setpoints, start_temp=70.0):
    """Generate a noisy temperature series that approaches each ``(target, n_rows)`` setpoint in turn."""
    temp, curve = start_temp, []
    for target, n_rows in setpoints:
        for _ in range(n_rows):
            temp += (target - temp) / 55
            curve.append(round(temp + rng.gauss(0, 0.07), 5))
    return curve


def _inject_bad_readings(rng, values, error_rate):
    return [
        (
            rng.choice([*MISSING_VALUES, FAULT_VALUE, 0.0, value + 40])
            if rng.random() < error_rate
            else value
        )
        for value in values
    ]


def _generate_master_tables(rng):
    cycling_profile = [
        (70, 100),
        (170, 1050),
        (72, 350),
        (150, 950),
        (190, 500),
        (75, 300),
        (140, 900),
    ]
    short_profile = [(70, 95), (160, 1000)]
    run_specs = {
        LARGE_INT: (cycling_profile, lambda: 1, 0),
        2: (
            short_profile + [(80, 200), (120, 300)],
            lambda: rng.choice([1, 1, 1, 2, 7, 900]),
            -3000,
        ),
        3: (short_profile, lambda: 10**9, 5),
        -4: (short_profile, lambda: 1, 86_000),
        5: ([(70, 1)], lambda: 1, 17),
        6: ([(70, 40)], lambda: 1, 590),
    }
    master_rows = []
    for run, (setpoints, next_step, start_index) in run_specs.items():
        curve = generate_heating_curve(rng, setpoints)
        channels = [
            _inject_bad_readings(rng, [round(t * gain, 5) for t in curve], 0.0007)
            for gain in (1, 1.2, 1.1, 1.02)
        ]
        if run == LARGE_INT:
            channels[0][2050:2300] = [None] * 250
            channels[1][700:900] = [0.0] * 200
            channels[2][230:290] = [101.5] * 30 + [102.5] * 30
            channels[2][1300] = 9.9e37
            channels[3][1275:1285] = [FAULT_VALUE] * 10
        if run in (-4, 6):
            channels[1 if run == -4 else 0] = [
                rng.choice(MISSING_VALUES) for _ in curve
            ]
        for n, index in enumerate(
            accumulate((next_step() for _ in curve[1:]), initial=start_index)
        ):
            clock = (
                format_clock(index)
                if rng.random() > 0.02
                else rng.choice(INVALID_CLOCKS[1:])
            )
            source_file = (
                rng.choice(["", ' a,"b" \\ ', "é\r\nx"])
                if run == 6
                else make_log_name(n // 600)
            )
            master_rows.append(
                (run, index, *(channel[n] for channel in channels), source_file, clock)
            )

    timestamp = datetime(2025, 3, 30, 2, 30)
    warehouse_rows = [
        (9, *row, timestamp)
        for row in master_rows[:200] + master_rows[150:200] + master_rows[-30:]
    ]
    warehouse_rows += [
        (4, *row[:2], None, *row[3:], timestamp + timedelta(microseconds=n % 2))
        for n, row in enumerate(master_rows[100:160])
    ]
    warehouse_rows += [
        (11, 99, n, 1.0, math.nan, None, 2.0, "gone.csv", "00:00:00", timestamp)
        for n in range(3)
    ]
    run_rows = [
        (LARGE_INT, "rigs/é 1", "F", timestamp),
        (2, "rigs/é 1", None, timestamp),
        (3, "b", "C", None),
        (77, "c", "C", timestamp),
    ]
    return {
        "master_logs": master_rows,
        "warehouse_temps": warehouse_rows,
        "test_runs": run_rows,
    }


def _generate_malformed_body(rng, header, n_lines, line_end="\n"):
    def generate_cell(name, n):
        if name == "Time":
            return rng.choice(
                [f"{n % 60}:{n * 7 % 60}.{n}"] * 6
                + ["60:00.0", "1:2", "1:2.1234567", ""]
            )
        value = 70 + n / 9 + (25 if rng.random() < 0.06 else 0)
        return rng.choice(
            [f"{value:.3f}"] * 9
            + [
                f" +{value:.2f}\t",
                f"{value:.4E}",
                "71.",
                str(FAULT_VALUE),
                rng.choice(INVALID_CELLS),
            ]
        )

    lines = [",".join(header)]
    for n in range(n_lines):
        line = ",".join(
            [generate_cell(name, n) for name in header][: rng.choice([99] * 9 + [2])]
        )
        lines += rng.choice([[line]] * 12 + [[line, line], ["", line], [" \t", line]])
    return line_end.join(lines) + rng.choice(["", line_end, "\r"])


def _files(rng):
    log_header = LOG_HEADER.split(",")
    legacy_header = ["Time", "21.174-1", "21.174-2", "Uncoated -2"]
    curve = generate_heating_curve(rng, [(70, 60), (160, 1140)])
    master_lines = [
        f"{t},{t * 1.2},{t * 1.1},{t + 1},a.csv,{n * 2},x" for n, t in enumerate(curve)
    ]
    master_lines += [
        "1,2,3,4,b.csv,0,x",
        "1,2,3,4,,-5,x",
        "1,2,3,4,,1.0",
        "72F,,NaN,71,,007",
        "1,2,3,4,c, 9",
        "1,2",
    ]
    rng.shuffle(master_lines)
    files = [
        (
            10,
            make_log_name(n * 5),
            n * 300,
            make_log_body(curve[n * 300 : n * 300 + 300]),
        )
        for n in range(4)
    ]
    files += [
        (
            LARGE_INT,
            make_log_name(1),
            10,
            _generate_malformed_body(rng, log_header, 30),
        ),
        (
            LARGE_INT,
            make_log_name(2),
            20,
            _generate_malformed_body(rng, log_header, 30),
        ),
        (LARGE_INT, make_log_name(50), 30, ""),
        (LARGE_INT, make_log_name(50), 400, make_log_body([70.0] * 10)[:-9]),
        (
            LARGE_INT,
            make_log_name(50),
            400,
            "\ufeff" + _generate_malformed_body(rng, log_header[::-1], 60, "\r\n"),
        ),
        (
            LARGE_INT,
            make_log_name(52, 15),
            40,
            _generate_malformed_body(
                rng, [*log_header, "AA03-1-1", "aa03-x", "Time", ""], 70
            ),
        ),
        (LARGE_INT, make_log_name(51, 5), 5000.75, make_log_body([80.0] * 10)),
        (LARGE_INT, make_log_name(59, 40), 50, make_log_body([90.0] * 50)),
        (
            LARGE_INT,
            make_log_name(59, 40),
            4000,
            LOG_HEADER + "\n1,2\n\n1,2,3,4,5,6,\n",
        ),
        (LARGE_INT, make_log_name(70), 50, LOG_HEADER),
        (
            LARGE_INT,
            make_log_name(71),
            50,
            _generate_malformed_body(rng, ["Time", "UN-1-1"], 5),
        ),
        (LARGE_INT, "LogFile_2025-02-30-00-00-00.csv", 60, make_log_body([60.0] * 3)),
        (LARGE_INT, "LogFile_2025-03-30-00-00-60.csv", 60, make_log_body([61.0] * 3)),
        (
            2,
            make_log_name(80),
            70,
            make_log_body([70.0, 70.0, 75.0, 70.0, 74.9, 70.0, 70.0]),
        ),
        (-4, make_log_name(81), 80, "\ufeff \r\n\t\n"),
        (-4, make_log_name(82), 90, make_log_body([70.0] * 4)),
        (-4, make_log_name(82), 3000, make_log_body([70.0])),
        (-4, make_log_name(83), 85, make_log_body([71.0] * 2)),
        (
            11,
            "master_logs.csv",
            0,
            "\n".join(
                [
                    "AA03_temp,uncoated_temp,UNCOATED_2_temp,SE02_temp,source_file,Index_Sample,time",
                    *master_lines,
                ]
            ),
        ),
        (
            12,
            "master_logs.csv",
            0,
            _generate_malformed_body(
                rng, ["SE02_temp", "se02_temp", "stable_marker"], 12
            ),
        ),
        (13, "master_logs.csv", 0, ""),
        (14, "master_logs.csv", 0, "index_sample\n1,2\n"),
        (
            15,
            "log-01012025-10-00.csv.csv",
            0,
            _generate_malformed_body(rng, legacy_header, 150),
        ),
        (
            15,
            "log-02012024-10-00.csv.csv",
            0,
            _generate_malformed_body(
                rng, [*legacy_header[:0:-1], "21.174-1", 'o"dd'], 140, "\r\n"
            ),
        ),
        (15, "_é, 100% [a]#?.csv.csv", 0, _generate_malformed_body(rng, log_header, 3)),
        (15, "Z.csv.csv", 0, "only,a header\n"),
        (16, "a.csv.csv", 0, "Time,lonely\n"),
        *(
            (run, make_log_name(1), 0, make_log_body([70.0, 71.0]))
            for run in (11, 12, 13, 5)
        ),
        (5, "master_logs.csv", 0, "index_sample\n900\n"),
    ]
    non_log_names = (
        ".hidden.csv",
        "_x.csv",
        "a:b.csv",
        "x_smoothed.csv",
        "notes.txt",
        "y.csv.gz",
        make_log_name(3).lower(),
        make_log_name(3) + "\n.csv",
    )
    files += [
        (2, name, 100, make_log_body([70.0]))
        for name in (
            *non_log_names,
            make_log_name(3).upper(),
            make_log_name(3).replace("2", "２"),
        )
    ]
    base_time = datetime(2025, 3, 30, 1, 30)
    rows = [
        (n, run, name, base_time + timedelta(seconds=offset), body)
        for n, (run, name, offset, body) in enumerate(files)
    ]
    ledger_rows = [(LARGE_INT, f" {make_log_name(n)}\t\r") for n in (0, 1, 1, 30)]
    ledger_rows += [
        (LARGE_INT, " \r"),
        (LARGE_INT, make_log_name(50).lower()),
        (2, "_x.csv"),
        (3, make_log_name(80)),
        (2, "\u00a0" + make_log_name(80)),
    ]
    export_rows = [
        (
            15,
            "wide é.txt",
            _generate_malformed_body(
                rng, ["t", "", " x ", "x", "x", *"abcdefghijk"], 400, "\r\n"
            ),
        ),
        (
            15,
            "_narrow",
            "\ufeff" + _generate_malformed_body(rng, ["t", "é", '"q"', "a", "b"], 20),
        ),
        (15, "bad.csv", "t,x\n1,2,3\n"),
        (15, "empty.csv", ""),
        *((run, "same.csv", "t,x\n0,70\n") for run in (15, 16, 17)),
    ]
    return {
        "log_files": rows + rows[3:9],
        "processed_logs": ledger_rows,
        "second_exports": export_rows,
    }


def _generate_logger_tables(rng):
    compiled_rows, second_logger_rows = [], []
    for run, n_rows, start_index, lag in (
        (LARGE_INT, 900, 1200, 3),
        (2, 330, -70, -30),
        (3, 20, 0, 0),
        (4, 40, 0, 5000),
        (5, 1, 0, None),
    ):
        curve = generate_heating_curve(
            rng, [(22, 100), (80, 300), (25, 250), (60, 250)], 22
        )[:n_rows]
        for n, temp in enumerate(curve):
            true_temps = [round(temp * (1 + probe / 200), 4) for probe in range(7)] + [
                50.0
            ]
            clock = f"{(3500 + n * 11) // 60 % 60}:{(3500 + n * 11) % 60}.{n % 7}"
            clock = rng.choice([clock] * 20 + [None, "61:00.0", "5:5", "0:0.000001"])
            if run == 5 or rng.random() > 0.03:
                compiled_rows.append(
                    (
                        run,
                        start_index + n,
                        clock,
                        *_inject_bad_readings(rng, true_temps[:7], 0.02),
                        true_temps[7],
                        21.0,
                    )
                )
            if lag is not None and rng.random() > 0.03:
                measured_temps = [
                    round(t * 1.01 + 0.3 + rng.gauss(0, 0.05 + p), 4)
                    for p, t in enumerate(true_temps)
                ]
                second_logger_rows.append(
                    (
                        run,
                        start_index + n + lag,
                        None,
                        *_inject_bad_readings(rng, measured_temps[:5], 0.02),
                        None,
                        7.0,
                        measured_temps[7],
                    )
                )
    return {
        "compiled_logs": compiled_rows,
        "second_logs": second_logger_rows + [(6, 0, "00:00:00", *[1.0] * 8)],
    }


def _generate_study_tables(rng):
    indoor_rows, outdoor_rows = [], []
    for run, n_rows in ((LARGE_INT, 800), (2, 130), (3, 1), (4, 70), (5, 35)):
        curve = generate_heating_curve(
            rng, [(50, 200), (65, 200), (80, 200), (95, 200)], 20
        )[:n_rows]
        for n, temp in enumerate(curve):
            elapsed_seconds = n - (n > 200) + 300 * (n > 500)
            use_invalid_clock = n % 37 == 11 or (run, n) == (2, 100)
            clock = (
                rng.choice(INVALID_CLOCKS)
                if use_invalid_clock
                else rng.choice(
                    [format_clock(elapsed_seconds), format_clock(elapsed_seconds)[1:]]
                )
            )
            readings = [
                round(temp * (0.9 + c / 100) + rng.gauss(0, 0.1), 2) for c in range(12)
            ]
            readings = _inject_bad_readings(
                rng, readings, 0 if run == LARGE_INT and n < 300 else 0.03
            )
            readings = (
                [0.1 * (c + 1) for c in range(12)]
                if run == 4
                else [None] * 12 if run == 5 else readings
            )
            if run == LARGE_INT and 245 <= n < 262 + n % 5:
                readings[4] += 9 + n % 4 * 6
            if n != 620:
                indoor_rows.append((run, n, clock, *readings[1::3]))
                outdoor_rows.append(
                    (
                        run,
                        n,
                        clock,
                        *readings,
                        rng.choice([18.5] * 30 + [FAULT_VALUE, None]),
                    )
                )
    phases = [
        (LARGE_INT, 1, 300, 5, 200),
        (LARGE_INT, 2, 350, 201, 290),
        (LARGE_INT, 3, 350, 250, 799),
        (LARGE_INT, 4, 400, 620, 700),
        (LARGE_INT, 5, 450, 700, 600),
        (2, 1, 300, -(2**62), 2**63 - 1),
        (2, 2, 400, 7, 7),
        (2, 3, 450, 20, 100),
        (3, 1, 300, 0, 0),
        (4, 2, 300, 0, 69),
        (5, 1, 500, 0, 34),
        (8, 1, 300, 0, 10),
        (8, 2, 400, 11, 39),
    ]
    faults = [
        (LARGE_INT, "mask", "coated_23_10_middle", 300, 480),
        (LARGE_INT, "mask", "coated_23_10_middle", 300, 480),
        (LARGE_INT, "mask", "ambient", 190, 200),
        (LARGE_INT, "mask", "Uncoated_middle", 10, 30),
        (LARGE_INT, "mask", None, 10, 30),
        (LARGE_INT, "drop", None, 150, 210),
        (LARGE_INT, "drop", "ambient", 205, 230),
        (LARGE_INT, "drop", None, 560, 550),
        (LARGE_INT, "drop", None, 790, 9000),
        (4, "mask", "uncoated_middle", 3, 9),
        (8, "drop", None, 8, 15),
    ]
    rows = [
        [*(round(rng.gauss(40 + c, 1), 3) for c in range(4)), n / 86400 + n % 2]
        for n in range(300)
    ]
    rows[20][1], rows[30], rows[40][4] = None, [], "0:0:40"
    rows[220][0], rows[221][2], rows[222][3] = "n/a", "#N/A", True
    sheet = [
        [*INDOOR_HEADERS, "time", None, "a & b", "time"],
        *rows,
        [],
        [None] * 5 + ["stray"],
        [],
    ]
    workbook_bodies = {
        LARGE_INT: make_workbook(sheet),
        2: make_workbook(sheet[:110], shared_strings=True),
        3: make_workbook([row[1:] for row in sheet[:5]]),
        4: make_workbook([row[:4] for row in sheet[:5]]),
        5: make_workbook(sheet)[:900],
        6: b"",
        7: make_workbook([]),
        8: make_workbook(
            [
                ["time", *OUTDOOR_HEADERS],
                *([n / 86400, *outdoor_rows[n][3:15], 18.0] for n in range(40)),
            ]
        ),
    }
    return {
        "indoor_samples": indoor_rows,
        "outdoor_samples": outdoor_rows,
        "test_phases": phases,
        "fault_intervals": faults,
        "workbook_faults": [
            (8, "drop", "ambient", 12, 18),
            (8, "drop", None, 30, 25),
            (8, "mask", "ambient", 3, 35),
        ],
        "workbooks": [
            (run, f"Bay é {run}.xlsx", body) for run, body in workbook_bodies.items()
        ],
    }
