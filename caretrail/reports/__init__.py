"""Views, standard reports, KPIs and dashboard tables."""
