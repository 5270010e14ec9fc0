"""A hand-made plant, small enough to work out every report value by hand.

All rows are invented for the tests.  Each one exercises an edge of the
report rules; the comment beside it says which.
"""

from plant_rows import D, T

RECORDED = T("2024-04-01 07:00")

GOLDEN = {
    "production_order": [
        (1, "O1", "L", T("2024-03-01"), T("2024-03-25"), None),   # Monday: first day of the week
        (2, "O2", "L", T("2024-03-01"), T("2024-03-29"), " x "),  # Friday: last day of the week
        (3, "O3", "L", T("2024-03-01"), T("2024-03-30"), None),   # Saturday: month only
        (4, "O4", "L", T("2024-03-01"), T("2024-03-26"), None),   # no qualifying routing pair
        (5, "O5", "A", T("2024-03-01"), None, None),              # never released
        (6, "O6", "L", T("2023-12-01"), T("2023-12-15"), None),   # December of the year before
    ],
    "material_demand": [
        (1, 1, 11, 101, 1001, D("10.0025")),  # counted once per routing pair (two): 20.005 -> 20.01
        (2, 1, 12, 102, 55955, D("999")),     # excluded item code
        (3, 1, 13, 103, 1003, D("888")),      # stocked only outside the release warehouses
        (4, 1, 14, 101, None, D("555")),      # null item code fails the exclusion test
        (5, 2, 11, 101, 1001, D("5.005")),    # half rounds up: 5.01
        (6, 3, 11, 101, 1001, D("7")),
        (7, 4, 11, 101, 1001, D("777")),
        (8, 5, 11, 101, 1001, D("666")),
        (9, 6, 11, 101, 1001, D("3")),
    ],
    "stock_item": [
        (21, 101, 590, 1, 1001, "steel"),
        (22, 102, 591, 1, 55955, "scrap"),
        (23, 103, 600, 1, 1003, "paint"),
        (24, 104, 590, None, 1004, "unclassified"),  # no item class: not consumption stock
    ],
    "routing_step": [
        (31, 1, 10, 53), (32, 1, 20, 40), (33, 2, 10, 53), (34, 3, 10, 40),
        (35, 4, 10, 99),  # other work centre
        (36, 4, 20, 53),  # no detail row
        (37, 5, 10, 53), (38, 6, 10, 53),
    ],
    "step_detail": [
        (901, 31, "K", D("1")), (902, 32, None, None), (903, 33, "K", D("1")), (904, 34, "K", D("1")),
        (905, 35, "K", D("1")), (907, 37, "K", D("1")), (908, 38, "K", D("1")),
    ],
    "stock_movement": [
        (1, 21, 1, "REP", 590, T("2024-03-25"), RECORDED, D("4.125")),        # half up: 4.13
        (2, 22, 2, "REQ", 591, T("2024-03-26"), RECORDED, D("6")),            # code 55955 counts here
        (3, 23, 3, "AJ1", 590, T("2024-03-27"), RECORDED, D("-1.5")),         # negative adjustment
        (4, 21, 1, "REP", 590, T("2024-03-28"), RECORDED, None),              # all-null instant
        (5, 21, 1, "REP", 590, T("2024-03-29 14:00"), RECORDED, D("2")),      # Friday afternoon: month only
        (6, 21, 4, "XXX", 590, T("2024-03-25"), RECORDED, D("100")),          # other movement type
        (7, 21, 1, "REP", 600, T("2024-03-25"), RECORDED, D("200")),          # other source warehouse
        (8, 24, 1, "REP", 590, T("2024-03-25"), RECORDED, D("300")),          # unclassified stock item
        (9, 21, 2, " REQ", 590, T("2024-03-25"), RECORDED, D("50")),          # leading blank fails
        (10, 21, 2, "req", 590, T("2024-03-25"), RECORDED, D("60")),          # lower case fails
    ],
    "shipment": [
        (41, 264401, "F", T("2024-03-27"), None),
        (42, 264400, "F", T("2024-03-27"), None),  # number not above the threshold
        (43, 264402, "A", T("2024-03-27"), None),  # open
        (44, 264403, "F", T("2024-03-31"), None),  # Sunday, last day of the month
        (45, 264404, "f", T("2024-03-27"), None),  # lower-case status fails
    ],
    "shipment_line": [(41, 51), (41, 52), (42, 51), (43, 51), (44, 51), (45, 51)],
    "sales_line": [(51, "S1", 61, D("3"), D("2.5")), (52, "S2", 62, D("10"), D("10"))],
    "commercial_item": [(61, 101, "F", None), (62, 102, "C", None)],
    "time_entry": [
        (1, 31, T("2024-03-25 09:00"), RECORDED, D("50")),
        (2, 32, T("2024-03-26 10:00"), RECORDED, D("50")),
        (3, 33, T("2024-03-31 16:00"), RECORDED, D("100")),  # afternoon of the month's last day counts
        (4, None, T("2024-03-05 11:00"), RECORDED, D("60")), # not booked on an order: total only
        (5, 33, T("2024-02-10 08:00"), RECORDED, D("30")),
        (6, 38, T("2023-12-20 08:00"), RECORDED, D("120")),  # order linked twice to the employee
        (7, 31, T("2023-03-10 08:00"), RECORDED, D("600")),  # same month, another year
    ],
    "order_project": [(1, 1461, "P1"), (2, 7, "P2"), (6, 1461, "P3"), (6, 1461, "P3")],
}
