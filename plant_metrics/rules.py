"""Business filters of the production reports, as one overridable bundle.

The defaults are the plant's reporting rules: which warehouses hold raw
material, which work centres mark an order as routed for release, which
movement types count as consumption, what a closed shipment is and whose
projects the project hours belong to.  Every measure takes a ``rules``
argument so a different plant or a what-if run can change them without
touching the plans.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ReportRules:
    # Released weight: stock warehouses, excluded item code, routing work centres.
    release_warehouses: tuple[int, ...] = (590, 591)
    excluded_item_code: int = 55955
    release_work_centers: tuple[int, ...] = (53, 40)
    # Consumed weight: movement type codes (exact, case and blanks matter) and source warehouses.
    consumption_type_codes: tuple[str, ...] = ("REP", "REQ", "AJ1")
    consumption_warehouses: tuple[int, ...] = (590, 591)
    # Shipped weight: shipment status, shipment number lower bound (exclusive), item type.
    shipment_status: str = "F"
    min_shipment_no: int = 264400
    shipped_item_type: str = "F"
    # Project hours: the employee responsible for the tracked projects.
    project_employee: int = 1461
    # Report calendar: the monthly row is due on these days of the month (inclusive).
    month_close_first_day: int = 1
    month_close_last_day: int = 7
    # Week label: both dates in this format, joined by this separator.
    label_date_format: str = "dd/MM/yy"
    label_separator: str = " - "


DEFAULT_RULES = ReportRules()
