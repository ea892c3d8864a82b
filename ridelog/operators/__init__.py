"""DataFrame transformations. Unless noted otherwise, ``rides`` refers to cleaned rides as in the silver layer."""
