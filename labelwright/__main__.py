from labelwright.cli import main

raise SystemExit(main())
