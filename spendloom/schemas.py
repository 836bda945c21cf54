"""Declared schemas of the input tables, the prepared tables and the stored tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
QUANTITY = DecimalType(18, 4)
MONEY = DecimalType(18, 2)
RATIO = DecimalType(9, 6)

RECEIPT, INVOICE = POSTING_TYPES = ("GR", "IR")
# WBS source reports, in descending order of precedence.
PROJECT, OPERATION, ACTIVITY = WBS_SOURCES = (
    "Project",
    "Operation",
    "Operation Activity",
)
LIFECYCLE_STATUSES = ("open", "closed", "gts_blocked", "pending_approval")


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by the named nullable columns."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return ``schema`` without the named fields."""
    return StructType([field for field in schema.fields if field.name not in names])


_POSTING_FIELDS = build_schema(
    source_seq=LONG,
    po_line_id=TEXT,
    posting_date=DATE,
    quantity=QUANTITY,
    first_seen=DATE,
)

# Raw exports and dumps of the planning database. ``source_seq`` is a row's position in its export.
INPUT_SCHEMAS = {
    "po_lines": build_schema(
        po_line_id=TEXT,
        po_number=TEXT,
        line_item_number=INT,
        po_creation_date=TEXT,
        plant_code=TEXT,
        sub_business_line=TEXT,
        vendor_id=TEXT,
        vendor_name=TEXT,
        vendor_category=TEXT,
        ultimate_vendor_id=TEXT,
        ultimate_vendor_name=TEXT,
        part_number=TEXT,
        description=TEXT,
        ordered_qty=QUANTITY,
        order_unit=TEXT,
        po_value_usd=MONEY,
        account_assignment_category=TEXT,
        valuation_class=TEXT,
        nis_line=TEXT,
        wbs_number=TEXT,
        promised_date=TEXT,
        requested_date=TEXT,
        po_approval_status=TEXT,
        po_receipt_status=TEXT,
        po_gts_status=TEXT,
    ),
    "gr_postings": _POSTING_FIELDS,
    "ir_postings": _POSTING_FIELDS,
    "po_details": build_schema(
        source_seq=LONG,
        po_number=TEXT,
        po_line_item=INT,
        requisition_number=TEXT,
        requisition_item=INT,
        cart_number=TEXT,
        cart_creator=TEXT,
    ),
    "wbs_reports": build_schema(
        source_seq=LONG,
        report_level=TEXT,
        project_number=TEXT,
        operation_number=TEXT,
        ops_activity_number=TEXT,
        wbs_name=TEXT,
        client_name=TEXT,
        rig=TEXT,
        project_type=TEXT,
        wbs_cell=TEXT,
        ops_district=TEXT,
        sbl_cell=TEXT,
        first_seen=DATE,
    ),
    "reservations": build_schema(
        source_seq=LONG,
        file_name=TEXT,
        file_modified_at=TIMESTAMP,
        reservation_line_id=TEXT,
        creation_date=TEXT,
        requirement_date=TEXT,
        part_number=TEXT,
        description=TEXT,
        reservation_source=TEXT,
        wbs_number=TEXT,
        requester_alias=TEXT,
        plant=TEXT,
        pegged_po_line=TEXT,
        pegged_po=TEXT,
        asset_num=TEXT,
        profit_center_line=TEXT,
        cost_center_line=TEXT,
        open_qty=QUANTITY,
        open_value=MONEY,
        reservation_status=TEXT,
    ),
    "code_lookups": build_schema(
        lookup_key=TEXT,
        lookup_kind=TEXT,
        lookup_value=TEXT,
        unit_rules=ArrayType(build_schema(sub_business_line=TEXT, only_location=TEXT)),
    ),
    "stored_lines": build_schema(
        po_line_item_id=TEXT,
        po_line_id=TEXT,
        po_number=TEXT,
        ordered_qty=QUANTITY,
        po_value_usd=MONEY,
        wbs_number=TEXT,
        po_receipt_status=TEXT,
        asset_code=TEXT,
        is_active=BOOLEAN,
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
        change_requests=ArrayType(
            build_schema(
                operation_type=TEXT,
                request_status=TEXT,
                requested_by=TEXT,
                requested_at=TIMESTAMP,
                old_value=TEXT,
                new_value=TEXT,
            )
        ),
    ),
    "projects": build_schema(
        project_id=TEXT,
        project_name=TEXT,
        sub_business_line=TEXT,
        start_date=DATE,
        forecast_versions=ArrayType(
            build_schema(
                version_id=TEXT,
                version_number=INT,
                reason_for_change=TEXT,
                created_at=TIMESTAMP,
            )
        ),
        rule_requests=ArrayType(
            build_schema(
                pr_number=TEXT,
                pr_line=INT,
                spend_type=TEXT,
                spend_sub_category=TEXT,
                expires_in_days=INT,
            )
        ),
    ),
    "cost_breakdown": build_schema(
        cost_breakdown_id=TEXT,
        project_id=TEXT,
        cost_line=TEXT,
        spend_type=TEXT,
        spend_sub_category=TEXT,
        budget_cost=MONEY,
        forecasts=ArrayType(build_schema(version_id=TEXT, forecasted_cost=MONEY)),
        edited_cost=MONEY,
    ),
    "po_mappings": build_schema(
        mapping_id=TEXT,
        po_line_item_id=TEXT,
        cost_breakdown_id=TEXT,
        mapped_amount=MONEY,
        project_id=TEXT,
        spend_type=TEXT,
        mapping_source=TEXT,
        rule_id=TEXT,
        requires_confirmation=BOOLEAN,
        confirmed_at=TIMESTAMP,
        is_amortised=BOOLEAN,
        created_at=TIMESTAMP,
        decision=build_schema(
            verdict=TEXT, new_cost_breakdown_id=TEXT, close_rule=BOOLEAN
        ),
    ),
    "pr_pre_mappings": build_schema(
        rule_id=TEXT,
        pr_number=TEXT,
        pr_line=INT,
        cost_breakdown_id=TEXT,
        rule_status=TEXT,
        pending_confirmation_count=INT,
        confirmed_count=INT,
        expires_at=TIMESTAMP,
        created_at=TIMESTAMP,
    ),
    "amortisation_terms": build_schema(
        source_seq=LONG, mapping_id=TEXT, start_date=DATE, period_months=INT
    ),
}

# User-requested actions on rules. The ``new_*`` columns apply to the ``edit`` action.
RULE_ACTIONS_SCHEMA = build_schema(
    rule_id=TEXT, rule_action=TEXT, new_cost_breakdown_id=TEXT, new_expires_at=TIMESTAMP
)

# Change events holding a rule's state after it was created, edited or ended.
RULE_CHANGES_SCHEMA = build_schema(
    drop_fields(
        INPUT_SCHEMAS["pr_pre_mappings"],
        "pending_confirmation_count",
        "confirmed_count",
    ),
    changed_at=TIMESTAMP,
)

# Optional input columns, read as null when missing. Every other column is required.
OPTIONAL_COLUMNS = {
    "po_lines": {
        "sub_business_line",
        "part_number",
        "description",
        "order_unit",
        "wbs_number",
    },
    "po_details": {"cart_number", "cart_creator"},
    "wbs_reports": set(INPUT_SCHEMAS["wbs_reports"].names)
    - {"source_seq", "report_level", "wbs_cell"},
    "reservations": set(INPUT_SCHEMAS["reservations"].names)
    - {"source_seq", "file_name", "file_modified_at", "reservation_line_id"}
    - {"open_qty", "open_value"},
    "code_lookups": {"unit_rules"},
    "stored_lines": {"asset_code", "change_requests"},
    "projects": {"start_date", "rule_requests"},
    "cost_breakdown": {"edited_cost"},
    "po_mappings": {"decision"},
}

# The five load-ready tables, in load order.
PREPARED_SCHEMAS = {
    "po_line_items": build_schema(
        po_line_id=TEXT,
        po_number=TEXT,
        po_creation_date=DATE,
        plant_code=TEXT,
        location=TEXT,
        sub_business_line=TEXT,
        pr_number=TEXT,
        pr_line=INT,
        requester=TEXT,
        vendor_id=TEXT,
        vendor_name=TEXT,
        vendor_category=TEXT,
        ultimate_vendor_name=TEXT,
        line_item_number=INT,
        part_number=TEXT,
        description=TEXT,
        ordered_qty=QUANTITY,
        order_unit=TEXT,
        po_value_usd=MONEY,
        account_assignment_category=TEXT,
        nis_line=TEXT,
        wbs_number=TEXT,
        expected_delivery_date=DATE,
        po_approval_status=TEXT,
        po_receipt_status=TEXT,
        po_gts_status=TEXT,
        open_po_qty=QUANTITY,
        open_po_value=MONEY,
        cost_impact_value=MONEY,
        cost_impact_pct=RATIO,
        fmt_po=BOOLEAN,
        wbs_validated=BOOLEAN,
        is_capex=BOOLEAN,
        is_gts_blocked=BOOLEAN,
        is_approval_blocked=BOOLEAN,
        is_effectively_closed=BOOLEAN,
        po_lifecycle_status=TEXT,
    ),
    "po_transactions": build_schema(
        transaction_id=TEXT,
        po_line_id=TEXT,
        transaction_type=TEXT,
        posting_date=DATE,
        quantity=QUANTITY,
        cost_impact_qty=QUANTITY,
        cost_impact_amount=MONEY,
        amount=MONEY,
    ),
    "grir_exposures": build_schema(
        po_line_id=TEXT,
        grir_qty=QUANTITY,
        grir_value=MONEY,
        first_exposure_date=DATE,
        days_open=INT,
        time_bucket=TEXT,
        snapshot_date=DATE,
    ),
    "wbs_details": build_schema(
        wbs_number=TEXT,
        wbs_source=TEXT,
        project_number=TEXT,
        operation_number=TEXT,
        ops_activity_number=TEXT,
        wbs_name=TEXT,
        client_name=TEXT,
        rig=TEXT,
        ops_district=TEXT,
        location=TEXT,
        sub_business_lines=ArrayType(TEXT),
    ),
    "reservations": build_schema(
        source_seq=LONG,
        reservation_line_id=TEXT,
        reservation_number=TEXT,
        reservation_line_number=INT,
        reservation_creation_date=DATE,
        reservation_requirement_date=DATE,
        part_number=TEXT,
        description=TEXT,
        open_reservation_qty=QUANTITY,
        open_reservation_value=MONEY,
        reservation_status=TEXT,
        reservation_source=TEXT,
        wbs_number=TEXT,
        requester_alias=TEXT,
        plant_code=TEXT,
        po_number=TEXT,
        po_line_number=INT,
        po_line_id=TEXT,
        asset_code=TEXT,
        asset_serial_number=TEXT,
    ),
}

_AUDIT_FIELDS = build_schema(created_at=TIMESTAMP, updated_at=TIMESTAMP)


def _with_surrogate_line_key(fact_schema: StructType) -> StructType:
    """Replace the line's business key with its surrogate key and append the audit columns."""
    renames = {"po_line_id": "po_line_item_id"}
    return build_schema(
        build_schema(**{renames.get(f.name, f.name): f.dataType for f in fact_schema}),
        _AUDIT_FIELDS,
    )


# Tables persisted in the store.
STORED_SCHEMAS = {
    "po_line_items": build_schema(
        build_schema(po_line_item_id=TEXT),
        PREPARED_SCHEMAS["po_line_items"],
        _AUDIT_FIELDS,
        is_active=BOOLEAN,
        asset_code=TEXT,
        change_requests=INPUT_SCHEMAS["stored_lines"]["change_requests"].dataType,
    ),
    "po_transactions": _with_surrogate_line_key(PREPARED_SCHEMAS["po_transactions"]),
    "grir_exposures": _with_surrogate_line_key(PREPARED_SCHEMAS["grir_exposures"]),
    "wbs_details": build_schema(PREPARED_SCHEMAS["wbs_details"], _AUDIT_FIELDS),
    "reservations": build_schema(
        drop_fields(PREPARED_SCHEMAS["reservations"], "source_seq"), _AUDIT_FIELDS
    ),
    "po_mappings": build_schema(
        INPUT_SCHEMAS["po_mappings"], mapped_by=TEXT, mapping_notes=TEXT
    ),
    "pr_pre_mappings": INPUT_SCHEMAS["pr_pre_mappings"],
    "projects": INPUT_SCHEMAS["projects"],
    "cost_breakdown": INPUT_SCHEMAS["cost_breakdown"],
}

# Upsert keys of the loaded tables.
STORED_KEYS = {
    "po_line_items": ("po_line_id",),
    "po_transactions": ("transaction_id",),
    "grir_exposures": ("po_line_item_id", "snapshot_date"),
    "wbs_details": ("wbs_number",),
    "reservations": ("reservation_line_id",),
}

# A line's balances for each month with a posting, and the ``pricing`` used to compute them.
BALANCES_SCHEMA = build_schema(
    po_line_id=TEXT,
    posting_month=TEXT,
    opening_received_qty=DecimalType(38, 4),
    opening_invoiced_qty=DecimalType(38, 4),
    closing_received_qty=DecimalType(38, 4),
    closing_invoiced_qty=DecimalType(38, 4),
    cost_amount=DecimalType(38, 2),
    closing_cost=DecimalType(38, 2),
    last_batch=INT,
    pricing=build_schema(ordered_qty=QUANTITY, po_value_usd=MONEY, is_simple=BOOLEAN),
)

# The effect of each change in line terms on previously booked cost.
REVALUATIONS_SCHEMA = build_schema(
    revaluation=INT,
    po_line_id=TEXT,
    posting_month=TEXT,
    reason=TEXT,
    cost_before=DecimalType(38, 2),
    cost_after=DecimalType(38, 2),
    cost_change=DecimalType(38, 2),
)

# The effect of each reconciliation against a full extract on a month's postings and cost.
ADJUSTMENTS_SCHEMA = build_schema(
    batch=INT,
    po_line_id=TEXT,
    posting_month=TEXT,
    postings_withdrawn=LONG,
    postings_added=LONG,
    cost_before=DecimalType(38, 2),
    cost_after=DecimalType(38, 2),
    cost_change=DecimalType(38, 2),
)

# One row's violation of one rule: opened by the first run to detect it, closed once it is resolved.
CASES_SCHEMA = build_schema(
    dataset=TEXT, row_key=TEXT, rule_name=TEXT, opened_on=DATE, closed_on=DATE
)

# Data profiles of the exports persisted between runs, and each run's drift from the previous one.
PROFILES_SCHEMA = build_schema(
    dataset=TEXT, is_early=BOOLEAN, metric=TEXT, count=LONG, sketch=BinaryType()
)
DRIFT_REPORTS_SCHEMA = build_schema(
    run_date=DATE,
    dataset=TEXT,
    metric=TEXT,
    baseline_value=DoubleType(),
    current_value=DoubleType(),
    delta=DoubleType(),
    drift_level=TEXT,
    distinct_estimate=LONG,
)
