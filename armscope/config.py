"""What an experiment analysis needs to know about its event log.

Every literal the analysis depends on lives here: event names, payload keys, the
traffic-quality value that marks a usable row, the two arms that are compared and
the scroll-depth thresholds. Functions take an ``ExperimentConfig`` and default to
``DEFAULT``, which describes the product-page experiment the reports were written for.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ExperimentConfig:
    # Event names, matched exactly (case-sensitive, no trimming).
    exposure_event: str = "ab_experiment_init"
    page_view_event: str = "page_viewed"
    size_event: str = "size_changed"
    cart_event: str = "product_added_to_cart"
    checkout_start_event: str = "checkout_initiated"
    purchase_event: str = "checkout_completed"
    scroll_event: str = "scroll"

    # Top-level keys read from the JSON payload of an event.
    arm_key: str = "experiment_var"
    order_key: str = "order_id"
    depth_key: str = "scroll_depth_pct"
    product_key: str = "sku"

    # Only rows whose session quality equals this value count as real traffic.
    valid_quality: str = "valid"

    # The arms compared in the attribution and headline figures.
    control_arm: str = "a"
    variant_arm: str = "b"

    # Scroll-depth thresholds, in percent of the page, reported as reach.
    depth_thresholds: tuple[int, ...] = (10, 25, 50, 75, 100)

    # Width of the time slices used to spread one client's exposures over tasks
    # when numbering them (see operators.cohort.number_exposures).
    exposure_slice: str = "hour"


DEFAULT = ExperimentConfig()
