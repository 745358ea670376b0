"""Runnable jobs: each reads the tables below a data folder and returns one result.

Every function takes ``(spark, data_dir)`` plus keyword parameters with the
standard report settings, so a scheduler or the command line can run any
report by name. The operators they call live in :mod:`carteira.operators`
and take a :class:`~carteira.sources.tables.Tables` bundle instead.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from carteira.operators import (
    customers,
    employees,
    engagement,
    forecast,
    goals,
    identity,
    inventory,
    leadscore,
    merchandise,
    sales,
    search,
    services,
    timelines,
)
from carteira.plans import dashboards
from carteira.operators.services import JobFilters
from carteira.sources.tables import Tables

# Standard report settings: the reporting date of the monthly dashboards, the
# reporting year and the run time stamped on changes.
REPORT_DATE = date(2026, 3, 15)
REPORT_YEAR = 2025
RUN_TIME = datetime(2026, 7, 1, 0, 0, 0)


def tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


# --- sales -----------------------------------------------------------------

def sales_by_month(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """Live sales of ``year`` per calendar month."""
    return sales.sales_by_month(tables(spark, data_dir), year)


def month_sales_kpis(spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE) -> DataFrame:
    """One row: live sales count, revenue and average ticket of the month of ``as_of``."""
    return sales.month_sales_kpis(tables(spark, data_dir), as_of)


def trailing_monthly_sales(spark: SparkSession, data_dir: str,
                           as_of: date = REPORT_DATE) -> DataFrame:
    """Live sales per 'yyyy-MM' from midnight twelve months before ``as_of``, no upper bound."""
    return sales.trailing_monthly_sales(tables(spark, data_dir), as_of)


def month_sales_by_status(spark: SparkSession, data_dir: str,
                          as_of: date = REPORT_DATE) -> DataFrame:
    """Count of the month's sales per exact status, cancelled and NULL included."""
    return sales.month_sales_by_status(tables(spark, data_dir), as_of)


def month_sales_by_employee_name(spark: SparkSession, data_dir: str,
                                 as_of: date = REPORT_DATE) -> DataFrame:
    """Live month sales per active employee name; namesakes merge, zeros kept."""
    return sales.month_sales_by_employee_name(tables(spark, data_dir), as_of)


def employee_performance(spark: SparkSession, data_dir: str,
                         as_of: date = REPORT_DATE) -> DataFrame:
    """Every active employee with the month's live sales, ranked by value."""
    return sales.employee_performance(tables(spark, data_dir), as_of)


def employee_of_month(spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE) -> DataFrame:
    """The active employee with the greatest completed sales value this month."""
    return sales.employee_of_month(tables(spark, data_dir), as_of)


def top_seller_of_month(spark: SparkSession, data_dir: str,
                        as_of: date = REPORT_DATE) -> DataFrame:
    """The active employee with the greatest live sales value this month."""
    return sales.top_seller_of_month(tables(spark, data_dir), as_of)


def sales_by_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every active employee with all-time live sales count and value."""
    return sales.sales_by_employee(tables(spark, data_dir))


def employee_sales_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee, inactive included: all-time completed sales count, value, average ticket."""
    return sales.employee_sales_stats(tables(spark, data_dir))


def employee_ranking(spark: SparkSession, data_dir: str, start: str = "2025-01-01",
                     end: str = "2025-12-31") -> DataFrame:
    """Active employees ranked by completed sales value in a day range."""
    return sales.employee_ranking(tables(spark, data_dir), start, end)


def list_sales(spark: SparkSession, data_dir: str, employee_id: int | None = 3,
               customer_id: int | None = None, status: str | None = "Concluída",
               start: str | None = "2026-01-01", end: str | None = "2026-03-31",
               method: str | None = None) -> DataFrame:
    """Sales with customer and employee names, newest first."""
    return sales.list_sales(tables(spark, data_dir), employee_id, customer_id, status, start, end,
                            method)


def sale_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale header with both names and its lines that name an existing product."""
    return sales.sale_detail(tables(spark, data_dir))


def sale_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales whose stored total is NULL or differs from line subtotals minus discount."""
    return sales.sale_total_mismatches(tables(spark, data_dir))


def approx_buyers_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers with live sales per 'yyyy-MM' (HyperLogLog++)."""
    return sales.approx_buyers_per_month(tables(spark, data_dir))


def approx_sale_value_quantiles(spark: SparkSession, data_dir: str,
                                year: int = REPORT_YEAR) -> DataFrame:
    """Approximate median, 90th and 99th percentile of live sale values per month."""
    return sales.approx_sale_value_quantiles(tables(spark, data_dir), year)


# --- customers -------------------------------------------------------------

def list_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """All customers as stored, by name under Unicode collation, then id."""
    return customers.list_customers(tables(spark, data_dir))


def customer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id and name of every customer, for pick lists."""
    return customers.customer_directory(tables(spark, data_dir))


def search_customers(spark: SparkSession, data_dir: str, q: str = "fábio") -> DataFrame:
    """Customers whose name or document contains ``q``, ignoring case but not accents."""
    return customers.search_customers(tables(spark, data_dir), q)


def customer_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each chosen customer with ``servicos[]`` and ``pagamentos[]``."""
    return customers.customer_detail(tables(spark, data_dir))


def customer_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments on jobs of the chosen customers, newest first, with the job's customer."""
    return customers.customer_payments(tables(spark, data_dir))


def customer_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs of the chosen customers with ``nome_cliente``, by delivery deadline (NULL last)."""
    return customers.customer_services(tables(spark, data_dir))


def customer_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full interaction history of the chosen customers with both names, newest first."""
    return customers.customer_contacts(tables(spark, data_dir))


def recent_contacts(spark: SparkSession, data_dir: str, k: int = 200) -> DataFrame:
    """The ``k`` newest interactions across all customers, with both names."""
    return customers.recent_contacts(tables(spark, data_dir), k)


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per customer from jobs, payments, sales, leads, tickets and contacts."""
    return customers.customer_360(tables(spark, data_dir))


def customer_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: all jobs, finished jobs ("received") and pending or in-production jobs."""
    return services.customer_balances(tables(spark, data_dir))


def home_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home page counters: customers, jobs with a customer and amount received on them."""
    return services.home_stats(tables(spark, data_dir))


# --- services --------------------------------------------------------------

# Standard period of the service reports: the years 2024 and 2025.
SERVICE_PERIOD = JobFilters(start="2024", end="2025")


def service_summary(spark: SparkSession, data_dir: str,
                    filters: JobFilters = SERVICE_PERIOD) -> DataFrame:
    """One row of job and payment totals for the filtered jobs."""
    return services.service_summary(tables(spark, data_dir), filters)


def services_by_status(spark: SparkSession, data_dir: str,
                       filters: JobFilters = SERVICE_PERIOD) -> DataFrame:
    """Job count and contract value per exact status (NULL is one group)."""
    return services.services_by_status(tables(spark, data_dir), filters)


def payments_by_method(spark: SparkSession, data_dir: str,
                       filters: JobFilters = SERVICE_PERIOD) -> DataFrame:
    """Payment count and amount per exact method, for payments on the filtered jobs."""
    return services.payments_by_method(tables(spark, data_dir), filters)


def service_status_shares(spark: SparkSession, data_dir: str,
                          filters: JobFilters = SERVICE_PERIOD) -> DataFrame:
    """Finished and pending jobs as whole percentages (halves up) of all filtered jobs."""
    return services.service_status_shares(tables(spark, data_dir), filters)


REPORT_FILTERS = JobFilters(start="2024", end="2025", status="Finalizado", customer_q="ara")


def services_report(spark: SparkSession, data_dir: str,
                    filters: JobFilters = REPORT_FILTERS) -> DataFrame:
    """Filtered job listing with the customer name, by customer name then id."""
    return services.services_report(tables(spark, data_dir), filters)


def services_report_totals(spark: SparkSession, data_dir: str,
                           filters: JobFilters = REPORT_FILTERS) -> DataFrame:
    return services.services_report_totals(tables(spark, data_dir), filters)


def payments_report(spark: SparkSession, data_dir: str, start: str = "2025-01-01",
                    end: str = "2025-06-30", status: str | None = None,
                    customer_q: str | None = None, method: str | None = "Pix") -> DataFrame:
    """Payments with their job and customer, filtered on the payment date."""
    return services.payments_report(tables(spark, data_dir), start, end, status, customer_q, method)


def payments_report_totals(spark: SparkSession, data_dir: str, start: str = "2025-01-01",
                           end: str = "2025-06-30", status: str | None = None,
                           customer_q: str | None = None,
                           method: str | None = "Pix") -> DataFrame:
    return services.payments_report_totals(tables(spark, data_dir), start=start, end=end,
                                           status=status, customer_q=customer_q, method=method)


def top_customers(spark: SparkSession, data_dir: str, filters: JobFilters = JobFilters(),
                  k: int = 10) -> DataFrame:
    """The ``k`` customer names with the highest contracted value."""
    return services.top_customers(tables(spark, data_dir), filters, k)


# --- goals -----------------------------------------------------------------

def list_goals(spark: SparkSession, data_dir: str, employee_id: int | None = None,
               kind: str | None = "vend", status: str | None = "Ativa",
               period: str | None = None) -> DataFrame:
    """Goals filtered by employee, kind (substring, any case), exact status and period."""
    return goals.list_goals(tables(spark, data_dir), employee_id, kind, status, period)


def goal_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every goal with its stored percentage and, for sales goals, the completed sales inside it."""
    return goals.goal_progress(tables(spark, data_dir))


def revenue_goal_attainment(spark: SparkSession, data_dir: str,
                            as_of: date = REPORT_DATE) -> DataFrame:
    """The month's live revenue against active revenue goals whose range contains ``as_of``."""
    return goals.revenue_goal_attainment(tables(spark, data_dir), as_of)


def active_goal_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals with status exactly 'Ativa', whatever their dates, ranked by percentage."""
    return goals.active_goal_ranking(tables(spark, data_dir))


# --- products and employees ------------------------------------------------

def list_products(spark: SparkSession, data_dir: str, q: str | None = "usb",
                  category: str | None = "ES", active_flag=True) -> DataFrame:
    """Product search on name or barcode plus a category substring, by name then id."""
    return inventory.list_products(tables(spark, data_dir), q, category, active_flag)


def low_stock_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active products at or below their minimum stock, lowest stock first."""
    return inventory.low_stock_products(tables(spark, data_dir))


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct exact categories of active products, without NULL and ''."""
    return inventory.product_categories(tables(spark, data_dir))


def inventory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exact category of active products: count, stock, stock value at sale price, alerts."""
    return inventory.inventory_summary(tables(spark, data_dir))


def operational_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: active low-stock products and active employees."""
    return inventory.operational_counts(tables(spark, data_dir))


def list_employees(spark: SparkSession, data_dir: str, q: str | None = None,
                   department_id: int | None = None, role: str | None = "vend",
                   active_flag=True) -> DataFrame:
    """Employees filtered by a name-or-role search, department, role substring and active flag."""
    return employees.list_employees(tables(spark, data_dir), q, department_id, role, active_flag)


def employee_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee, inactive included, with completed-sales statistics and active goals."""
    return employees.employee_detail(tables(spark, data_dir))


# --- leads and tickets -----------------------------------------------------

def list_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """All leads with customer and responsible employee names, newest first."""
    return engagement.list_leads(tables(spark, data_dir))


def leads_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads bucketed by exact stage for a board, as flat rows with a position."""
    return engagement.leads_by_stage(tables(spark, data_dir))


def list_tickets(spark: SparkSession, data_dir: str, status: str | None = "Aberto") -> DataFrame:
    """Tickets of an exact status (or all) with customer and assignee names, newest first."""
    return engagement.list_tickets(tables(spark, data_dir), status)


def monthly_commissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commission of every employee on completed sales, month by month."""
    return sales.monthly_commissions(tables(spark, data_dir))


def ticket_sla_report(spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME) -> DataFrame:
    """Tickets solved within or beyond their promised hours, per month and priority."""
    return engagement.ticket_sla_report(tables(spark, data_dir), as_of)


def double_booked_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appointments that clash with another one of the same employee, with the number of clashes."""
    return engagement.double_booked_appointments(tables(spark, data_dir))


def product_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the five that most distinctly sell together with it."""
    return sales.product_companions(tables(spark, data_dir))


def list_departments(spark: SparkSession, data_dir: str, include_inactive: bool = False) -> DataFrame:
    """Active departments, or all of them, by name."""
    return engagement.list_departments(tables(spark, data_dir), include_inactive)


def list_appointments(spark: SparkSession, data_dir: str, status: str | None = "Pendente") -> DataFrame:
    """Appointments of an exact status (or all) with customer and employee names, by start time."""
    return engagement.list_appointments(tables(spark, data_dir), status)


def list_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """All campaigns, newest start first, missing start dates before them."""
    return engagement.list_campaigns(tables(spark, data_dir))


def customer_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers in a group of two or more: ``cliente_id, grupo, tamanho``."""
    return identity.customer_duplicate_groups(tables(spark, data_dir))


def lead_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every open lead (stage not 'Ganho' or 'Perdido', NULL included) with ``chance_ganho``."""
    return leadscore.lead_win_model(tables(spark, data_dir))


def find_customers(spark: SparkSession, data_dir: str, terms: DataFrame) -> DataFrame:
    """Customers whose name or document contains any of many terms: ``termo, id, nome, documento``."""
    customers_found = tables(spark, data_dir).clientes.select("id", "nome", "documento")
    return search.search_terms(customers_found, ["nome", "documento"], terms)


def lead_revenue_forecast(spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME) -> DataFrame:
    """Expected revenue of open leads by coming month, from value, probability and time to decision."""
    return forecast.lead_revenue_forecast(tables(spark, data_dir), as_of)


def campaign_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each marketing campaign paid per lead and per conversion."""
    return engagement.campaign_return(tables(spark, data_dir))


def contact_channel_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the chance to win a lead falls without each type of contact."""
    return timelines.contact_channel_effect(tables(spark, data_dir))


def contact_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts of a customer no more than 30 days apart, joined into sessions."""
    return timelines.contact_sessions(tables(spark, data_dir))


def sale_last_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale with the last contact with its customer before it."""
    return timelines.sale_last_contact(tables(spark, data_dir))


def margin_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue less cost of sold products by category, employee and month, with all subtotals."""
    return merchandise.margin_report(tables(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who keep buying in the months after their first purchase, by its month."""
    return merchandise.customer_cohorts(tables(spark, data_dir))


# --- dashboards ------------------------------------------------------------

def service_dashboard(spark: SparkSession, data_dir: str,
                      filters: JobFilters = SERVICE_PERIOD) -> DataFrame:
    """Job and payment totals, status breakdown, top ten customers and payment methods."""
    return dashboards.service_dashboard(tables(spark, data_dir), filters)


def sales_dashboard(spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Month KPIs, revenue goal, stock alerts, top seller, trailing months, sellers, statuses."""
    return dashboards.sales_dashboard(tables(spark, data_dir), as_of)
