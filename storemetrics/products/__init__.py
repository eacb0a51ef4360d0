"""Product analytics: conversion, market basket analysis, price history and browsing-based ranking."""
