"""Shipment business logic, implemented as lazy DataFrame transformations that perform no writes."""
